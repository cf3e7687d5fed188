"""Tests for pairing each document with its predecessor, using a sorted list as the reference."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from openbell.llm.succession import with_previous_value
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_unchanged,
    documents,
    sort_null_safe,
)
from tests.support import to_records


def test_handles_edge_cases(odd_docs):
    clashing_df = odd_docs.withColumns(
        dict.fromkeys(["id", "range", "ranges", "_range", "_is_own"], F.lit("mine"))
    )
    actual = to_records(
        with_previous_value(clashing_df, F.struct("doc_id", "text"), range_bytes=100)
    )
    sorted_rows = sorted(
        ((doc_id, text) for doc_id, text, _ in EDGE_CASE_ROWS),
        key=lambda row: [(value is not None, value) for value in row],
    )
    expected = [(*row, *sorted_rows[i - 1]) for i, row in enumerate(sorted_rows)]
    assert sort_null_safe(
        (row["doc_id"], row["text"], *row["previous"].values()) for row in actual
    ) == sort_null_safe(expected)
    assert list(actual[0]) == [*clashing_df.columns, "previous"]
    assert_clashing_columns_unchanged(actual)


@pytest.mark.parametrize("ids", [[], [7]])
def test_empty_and_single_row_input(spark, ids):
    result_df = with_previous_value(
        documents(spark, [(doc_id, "alone") for doc_id in ids]), F.col("doc_id")
    )
    assert [row["previous"] for row in to_records(result_df)] == ids


def test_partitions_are_balanced_by_bytes_not_row_count(spark):
    docs = documents(spark, [(i, "x" * (5000 if i < 200 else 10)) for i in range(1000)])
    result_df = with_previous_value(docs, F.col("doc_id"), range_bytes=30_000)
    bytes_per_partition = Counter()
    for row in to_records(result_df.withColumn("task", F.spark_partition_id())):
        assert row["previous"] == (row["doc_id"] - 1) % 1000
        bytes_per_partition[row["task"]] += row["n_chars"]
    assert max(bytes_per_partition.values()) <= 35_000
