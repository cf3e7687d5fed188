"""Tests for the external shuffle: an exact Fisher-Yates permutation, balanced shards and a JVM-only plan."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from openbell.llm import queries, sharding
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_unchanged,
    documents,
    sort_null_safe,
)
from tests.support import index_by_key, final_plan, to_records


def assert_shards_balanced_and_contiguous(rows, n_shards):
    slots = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(n_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def test_fisher_yates_position_matches_sequential_swaps(spark):
    position_col = sharding.fisher_yates_position(F.col("id"), F.lit(50), F.lit(3), 42)
    rows = (
        spark.range(50)
        .select("id", F.expr("pmod(xxhash64(42, 3, id), id + 1)"), position_col)
        .collect()
    )
    permutation = list(range(50))
    for i, j, _ in rows:
        permutation[i], permutation[j] = permutation[j], permutation[i]
    assert [permutation[position] for *_, position in rows] == list(range(50))


def test_all_permutations_are_equally_likely(spark):
    position_cols = [
        sharding.fisher_yates_position(F.lit(i), F.lit(4), F.col("id"), 42)
        for i in range(4)
    ]
    counts = Counter(map(tuple, spark.range(12_000).select(position_cols).collect()))
    assert len(counts) == 24 and all(420 < count < 580 for count in counts.values())


def test_order_is_random_and_depends_only_on_seed(spark, either_size):
    docs = documents(spark, [(i, "copy" if i % 3 else str(i)) for i in range(1003)])

    def get_shuffled_ids(df, **options):
        sharded_rows = to_records(
            sharding.shuffle_into_shards(df, 7, bucket_rows=50, **options)
        )
        assert_shards_balanced_and_contiguous(sharded_rows, 7)
        return [
            row["doc_id"]
            for row in sorted(sharded_rows, key=lambda row: (row["shard"], row["slot"]))
        ]

    baseline = get_shuffled_ids(docs)
    assert baseline == get_shuffled_ids(docs.repartition(5), task_bytes=100)
    assert sorted(baseline) == list(range(1003))
    assert (
        np.abs(
            np.corrcoef([baseline, get_shuffled_ids(docs, seed=1), range(1003)])
            - np.eye(3)
        ).max()
        < 0.1
    )


def test_shard_assignment_matches_fisher_yates_within_hash_buckets(spark):
    docs = documents(spark, [(i, str(i)) for i in range(100)])
    hashed_ids = sorted(
        docs.selectExpr("xxhash64(42, doc_id, text)", "doc_id").collect()
    )
    swaps_df = spark.range(400).selectExpr(
        "id", "pmod(xxhash64(42, id div 100, id % 100), id % 100 + 1)"
    )
    swap_targets, expected = dict(swaps_df.collect()), []
    for bucket in range(4):
        doc_ids = [doc_id for row_hash, doc_id in hashed_ids if row_hash % 4 == bucket]
        for i, j in ((i, swap_targets[100 * bucket + i]) for i in range(len(doc_ids))):
            doc_ids[i], doc_ids[j] = doc_ids[j], doc_ids[i]
        expected += doc_ids
    actual = index_by_key(
        sharding.shuffle_into_shards(docs, 5, bucket_rows=25), "doc_id", "shard", "slot"
    )
    assert actual == {
        doc_id: divmod(position, 20) for position, doc_id in enumerate(expected)
    }


def test_duplicates_are_distributed_as_in_uniform_shuffle(spark, either_size):
    docs = documents(spark, [(i, "text") for i in range(2000)] * 3).withColumn(
        "tags", F.expr("map('a', 1)")
    )
    sharded_rows = to_records(sharding.shuffle_into_shards(docs, 10))
    assert_shards_balanced_and_contiguous(sharded_rows, 10)
    colocation_counts = Counter(
        Counter((row["doc_id"], row["shard"]) for row in sharded_rows).values()
    )
    assert colocation_counts[3] == pytest.approx(
        2000 * 0.01, abs=15
    ) and colocation_counts[2] == pytest.approx(2000 * 0.27, abs=70)


def test_heavily_duplicated_row_does_not_skew_tasks(spark):
    docs = spark.range(30_000).selectExpr(
        "1L as doc_id", "'same' as text", "if(id < 5, id, null) as note"
    )
    sharded_rows = to_records(
        sharding.shuffle_into_shards(docs, 4, bucket_rows=32).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert_shards_balanced_and_contiguous(sharded_rows, 4)
    assert Counter(row["note"] for row in sharded_rows) == dict.fromkeys(
        range(5), 1
    ) | {None: 29_995}
    assert (
        max(Counter(row["task"] for row in sharded_rows).values())
        < 1.2 * 30_000 / spark.sparkContext.defaultParallelism
    )


def test_plan_has_single_shuffle_and_no_python_udf(spark, tiny_dir):
    plan = final_plan(
        sharding.shuffle_into_shards(
            queries.read_documents(spark, tiny_dir), 3, bucket_rows=20
        )
    )
    assert (
        plan.count("- Exchange ") == 1 and "Python" not in plan and "Arrow" not in plan
    )


def test_handles_edge_cases(odd_docs, no_docs, tmp_path):
    rows = to_records(
        sharding.write_shards(
            odd_docs.withColumn("Shard", F.lit("old")), str(tmp_path / "odd"), 40
        )
    )
    assert sort_null_safe(
        (row["doc_id"], row["text"], row["source"]) for row in rows
    ) == sort_null_safe(EDGE_CASE_ROWS)
    assert_shards_balanced_and_contiguous(rows, 40)
    assert_clashing_columns_unchanged(rows)
    assert sharding.write_shards(no_docs, str(tmp_path / "none"), 3).collect() == []
    with pytest.raises(ValueError, match="one shard"):
        sharding.shuffle_into_shards(no_docs, 0)


def test_files_are_in_slot_order(spark, tmp_path):
    sharding.write_shards(
        documents(spark, [(i, "x") for i in range(500)]),
        str(tmp_path / "out"),
        2,
        bucket_rows=20,
    )
    files = sorted(tmp_path.glob("out/shard=1/*.parquet"))
    assert len(files) > 1
    assert [
        slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
    ] == list(range(250))


def test_shuffled_shards_query_matches_reference(spark, tiny_dir, sample_texts):
    sharded_df = queries.shuffled_shards(spark, tiny_dir)
    assert_shards_balanced_and_contiguous(to_records(sharded_df), 40)
    encoded = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = {
        doc_id: (len(data) + 16, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded.items()
    }
    assert (
        index_by_key(sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
