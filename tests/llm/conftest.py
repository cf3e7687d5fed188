"""Shared corpus fixtures."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS).coalesce(3))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_rows(tiny_dir):
    """Return the documents of the smallest sample dataset, sorted by doc_id."""
    return pq.read_table(f"{tiny_dir}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_rows):
    return {row["doc_id"]: row["text"] or "" for row in sample_rows}
