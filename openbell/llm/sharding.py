"""Shuffle a corpus into shards with a two-pass external shuffle, using only built-in Spark functions.

A seeded hash assigns rows to buckets that fit in memory, and a Fisher-Yates shuffle then permutes each
bucket. The concatenated buckets form a uniform permutation of the corpus, which is split into
equal-sized shards. Each task processes consecutive buckets, so rows cross the network once and every
file holds consecutive slots.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from openbell.llm.columns import packed, get_unused_column_name
from openbell.operators.joins import broadcast_if_small, lookup_join
from openbell.operators.ranks import with_running_totals
from openbell.sources.scratch import stage

SEED = 42
BUCKET_BYTES = 4 * 2**20
# SQL cannot swap in place, so shuffling a bucket is quadratic in its row count.
BUCKET_ROWS = 256
TASK_BYTES = 32 * 2**20


def fisher_yates_position(
    index: Column, n_rows: Column, bucket: Column, seed: int
) -> Column:
    """Return the final position of the row at zero-based ``index`` after its bucket's Fisher-Yates shuffle.

    Step k swaps position k with a seeded random position in [0, k], so steps before ``index`` never affect the row.
    """

    def swap_target(step: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), bucket, step), step + 1)

    def swap(position: Column, step: Column) -> Column:
        return (
            F.when(position == step, swap_target(step))
            .when(position == swap_target(step), step)
            .otherwise(position)
        )

    return F.aggregate(
        F.sequence(index.cast("bigint"), n_rows - 1), index.cast("bigint"), swap
    )


def _with_shuffle_keys(docs: DataFrame, seed: int) -> DataFrame:
    """Return each row as a ``packed`` struct, with a seeded per-row hash in the draw column.

    Duplicate rows are distinguished only by a copy index. They are counted with map-side aggregation, then
    regenerated in bucket-sized chunks spread across many tasks.
    """
    key = F.struct("doc_id").alias("id")
    rows = packed(docs, key, F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    duplicate_ids = stage(docs.groupBy(key).count().where("count > 1").select("id"))
    if duplicate_ids.isEmpty():
        return rows.select("row", "draw")
    # Hash both encodings: JSON preserves field boundaries, and the string cast preserves full timestamp precision.
    content_hash = F.sha2(
        F.concat(F.to_json("row"), F.col("row").cast("string")), 256
    ).alias("contents")
    duplicate_rows = (
        lookup_join(rows, duplicate_ids, ["id"], "left_semi")
        .groupBy(content_hash)
        .agg(F.first("row").alias("row"), F.count("*").alias("n"))
        .withColumn("first", F.expr(f"explode(sequence(0, n - 1, {BUCKET_ROWS}))"))
        .repartition(
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "contents",
            "first",
        )
        .withColumn(
            "copy",
            F.expr(f"explode(sequence(first, least(first + {BUCKET_ROWS}, n) - 1))"),
        )
        .select("row", F.xxhash64(F.lit(seed), "contents", "copy").alias("draw"))
    )
    return (
        lookup_join(rows, duplicate_ids, ["id"], "left_anti")
        .select("row", "draw")
        .union(stage(duplicate_rows))
    )


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = SEED,
    bucket_bytes: int = BUCKET_BYTES,
    bucket_rows: int = BUCKET_ROWS,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Add zero-based shard and slot columns. Slots are contiguous per shard, and shard sizes differ by at most one row.

    The order depends only on the rows, the seed and the bucket sizes, not on input partitioning or
    cluster layout. Nulls are hashed like any other value, and duplicate rows are shuffled independently
    of each other. If there are fewer rows than shards, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("There must be one shard at least.")
    n_rows, n_bytes = docs.agg(
        F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    ).first()
    n_buckets = math.ceil(max(n_rows / bucket_rows, n_bytes / bucket_bytes, 1))
    n_tasks = min(
        max(n_bytes // task_bytes, docs.sparkSession.sparkContext.defaultParallelism),
        n_buckets,
    )
    bucketed = (
        _with_shuffle_keys(docs, seed)
        .withColumn("bucket", F.pmod("draw", F.lit(n_buckets)))
        .withColumn("task", F.expr(f"int(bucket * {n_tasks} div {n_buckets})"))
    )
    task_offsets = with_running_totals(
        bucketed.groupBy("task").count(), ["task"], ["count"]
    ).select("task", "count_before")

    row_window = Window.partitionBy("task").orderBy("bucket", "draw")
    bucket_window = Window.partitionBy("task").orderBy("bucket")
    indexed = bucketed.repartitionById(n_tasks, F.col("task")).withColumns(
        {
            "arrival": F.row_number().over(row_window) - 1,
            "bucket_start": F.rank().over(bucket_window) - 1,
            "bucket_end": F.count("*").over(bucket_window),
        }
    )
    start = F.col("bucket_start")
    shuffled_index = fisher_yates_position(
        F.col("arrival") - start, F.col("bucket_end") - start, F.col("bucket"), seed
    )

    position_col = get_unused_column_name(docs, "position")
    total_rows = max(n_rows, 1)
    return (
        indexed.join(broadcast_if_small(task_offsets), "task")
        .select(
            "row.*",
            (F.col("count_before") + start + shuffled_index).alias(position_col),
        )
        .withColumn(
            "shard", F.expr(f"int({position_col} * {n_shards} div {total_rows})")
        )
        .withColumn(
            "slot",
            F.expr(
                f"{position_col} - (bigint(shard) * {total_rows} + {n_shards - 1}) div {n_shards}"
            ),
        )
        .drop(position_col)
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    n_shards: int,
    seed: int = SEED,
    **size_options: int,
) -> DataFrame:
    """Write ``shuffle_into_shards`` output to a new directory, partitioned by shard and sorted by slot, and read it back."""
    sharded = shuffle_into_shards(docs, n_shards, seed, **size_options)
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        output_dir, partitionBy="shard", compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_dir)
