"""Tests that corpus queries expressible in SQL match their DuckDB equivalents."""

import pytest

from openbell.llm import queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, run_duckdb_sql

TEXT_QUERIES = [
    queries.quality_verdicts,
    queries.repeated_passage_removal,
    queries.repeated_word_removal,
]


@pytest.mark.parametrize(
    "query", [*TEXT_QUERIES, queries.embedding_clusters, queries.filter_interactions]
)
def test_matches_duckdb_on_sample_data(spark, tiny_dir, query):
    expected = run_duckdb_sql(
        tiny_dir, query.__name__, ["documents", "embeddings", "labels"]
    )
    assert_same_rows(query(spark, tiny_dir), expected)


@pytest.mark.parametrize("query", TEXT_QUERIES)
def test_matches_duckdb_on_edge_cases(spark, tmp_path, query):
    texts = [text for _, text, _ in EDGE_CASE_ROWS] + [
        "Home | News | Sport\n" + generate_text(1),
        3 * generate_text(4),
        "la " * 40,
    ]
    documents(spark, enumerate(texts)).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        query(spark, str(tmp_path)),
        run_duckdb_sql(str(tmp_path), query.__name__, ["documents"]),
    )
