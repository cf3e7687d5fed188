"""Lookup, as-of and day-range joins that avoid row explosion and hot-key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from openbell.sources.scratch import checkpoint

# A lazy function for ``DataFrame.transform``, returned by an operator once it has materialised its lookup tables.
Step = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_BYTES_KEY = "spark.openbell.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20

# Any key outside the 1,000 most frequent accounts for at most 0.1% of the rows.
MAX_HOT_KEYS = 1000

_FIELD_BYTES = 16


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size in bytes, erring on the high side."""
    base_bytes = F.lit(_FIELD_BYTES).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        return base_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            base_bytes,
            lambda acc, element: acc + _estimate_bytes(element, data_type.elementType),
        )
        return F.coalesce(array_bytes, base_bytes)
    if isinstance(data_type, MapType):
        key_bytes = _estimate_bytes(F.map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _estimate_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            base_bytes,
        )
    return base_bytes


def _choose_join_strategy(table: DataFrame) -> tuple[DataFrame, str]:
    """Checkpoint a table and return it with the cheapest join hint its measured size allows."""
    table, conf = checkpoint(table), table.sparkSession.conf
    row_bytes = sum(
        _estimate_bytes(table[field.name], field.dataType) for field in table.schema
    )
    table_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    max_bytes = int(conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES)))
    if table_bytes <= max_bytes:
        return table, "broadcast"
    return table, (
        "shuffle_hash"
        if table_bytes / int(conf.get("spark.sql.shuffle.partitions")) <= max_bytes
        else "merge"
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's measured size allows, or a shuffle join hint otherwise."""
    table, strategy = _choose_join_strategy(table)
    return table.hint(strategy)


def prepare_lookup(table: DataFrame, on: Sequence[str], how: str = "left") -> Step:
    """Return a transform that joins a lookup table with one row per key onto potentially skewed rows.

    A small table is broadcast, so the input is not shuffled. Otherwise, only the entries for the
    ``MAX_HOT_KEYS`` most frequent keys are broadcast, and the remaining keys use a shuffle join,
    which is then balanced. That path scans the input three times, so materialise it first if it
    is expensive to compute.
    """
    on = list(on)
    table, strategy = _choose_join_strategy(table)

    def broadcast_join(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(table), on, how)

    def skew_join(rows: DataFrame) -> DataFrame:
        key_counts = rows.groupBy(*on).count().orderBy(F.desc("count"))
        hot_keys = F.broadcast(
            checkpoint(
                key_counts.limit(MAX_HOT_KEYS).select(F.xxhash64(*on).alias("_hash"))
            )
        )
        # The hash is never null, and as the leading join key it gives Spark a numeric sort key with few ties.
        rows, lookup_df = (
            df.withColumn("_hash", F.xxhash64(*on)) for df in (rows, table)
        )
        hot_lookup_df = broadcast_if_small(
            lookup_df.join(hot_keys, "_hash", "left_semi")
        )
        hot_df = rows.join(hot_keys, "_hash", "left_semi").join(
            hot_lookup_df, ["_hash", *on], how
        )
        cold_df = rows.join(hot_keys, "_hash", "left_anti").join(
            lookup_df.hint(strategy), ["_hash", *on], how
        )
        return hot_df.unionByName(cold_df).drop("_hash")

    return broadcast_join if strategy == "broadcast" else skew_join


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table onto ``rows`` using ``prepare_lookup``."""
    return prepare_lookup(table, on, how)(rows)


def prepare_as_of_lookup(
    rows: DataFrame,
    history: DataFrame,
    row_date_col: str,
    history_date_col: str,
    by: Sequence[str] = (),
    same_day: bool = True,
) -> Step:
    """Return a transform that adds the latest ``history`` record as of each row's date, or nulls if there is none.

    ``history`` must have one record per ``by`` key and day. All values come from that one record, including
    nulls. The lookup dates are unioned with the history and forward-filled. They are deduplicated first,
    so the number of calendar days bounds each window partition, and no range join is needed.
    """
    payload_cols = [name for name in history.columns if name not in by]
    lookup_dates = (
        rows.select(*by, F.col(row_date_col).alias("_day")).dropna().distinct()
    )
    history_records = history.dropna(subset=[*by, history_date_col]).select(
        *by,
        F.col(history_date_col).alias("_day"),
        F.struct(*payload_cols).alias("_entry")
    )
    is_lookup_row = F.col("_entry").isNull()
    date_window = Window.partitionBy(*by).orderBy(
        "_day", is_lookup_row if same_day else ~is_lookup_row
    )
    fill_window = date_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    as_of_df = (
        history_records.unionByName(lookup_dates, allowMissingColumns=True)
        .withColumn("_answer", F.last("_entry", ignorenulls=True).over(fill_window))
        .where(is_lookup_row)
        .select(*by, F.col("_day").alias(row_date_col), "_answer.*")
    )
    return prepare_lookup(as_of_df, [*by, row_date_col])


def day_range_join(
    events: DataFrame,
    series: DataFrame,
    event_date_col: str,
    series_date_col: str,
    by: Sequence[str],
    first_offset: int,
    last_offset: int,
) -> DataFrame:
    """Join each event to its series rows within an inclusive range of day offsets, adding ``day_offset``.

    Dates are grouped into buckets as wide as the range, and the bucket is part of the join key. Each
    event therefore matches at most two buckets rather than its key's full history, and a long history
    is distributed across many tasks.
    """
    bucket_days = last_offset - first_offset + 1

    def date_bucket(date_col: str, offset: int = 0) -> Column:
        return F.floor((F.unix_date(date_col) + offset) / bucket_days)

    event_buckets = F.sequence(
        date_bucket(event_date_col, first_offset),
        date_bucket(event_date_col, last_offset),
    )
    return (
        events.withColumn("_block", F.explode(event_buckets))
        .join(
            series.withColumn("_block", date_bucket(series_date_col)), [*by, "_block"]
        )
        .withColumn("day_offset", F.datediff(series_date_col, event_date_col))
        .where(F.col("day_offset").between(first_offset, last_offset))
        .drop("_block")
    )
