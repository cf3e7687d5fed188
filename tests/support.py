"""Helpers for building small inputs and comparing results."""

import math
import os
import tracemalloc
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager, suppress
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from openbell import plain_sql
from openbell.learning import stages
from openbell.operators.joins import MAX_BROADCAST_BYTES_KEY
from openbell.sources.literals import literal_table
from openbell.sources.schemas import RAW_SCHEMAS

# Disable broadcast joins and partition coalescing so small inputs use the same code paths as large ones on a cluster.
LARGE_DATA_CONFIG = {
    MAX_BROADCAST_BYTES_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

DEFAULT_LISTING = {
    "listing_id": 1,
    "ticker": "AA",
    "ipo_date": date(2021, 3, 5),
    "offer_price": 10.0,
    "first_day_return_pct": 5.0,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def measure_disk_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the size in bytes of the shuffle files, checkpoints and staged tables it leaves on disk."""
    shuffle_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    folders = [
        Path(folder)
        for folder in (*shuffle_dirs, spark.conf.get("spark.checkpoint.dir"))
    ]

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            Path(root, name)
            for folder in folders
            for root, _, names in os.walk(folder)
            for name in names
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    existing_files = get_file_sizes()
    action()
    return sum(
        size for path, size in get_file_sizes().items() if path not in existing_files
    )


def measure_peak_memory(action: Callable[[], object]) -> tuple:
    """Run ``action`` and return its result and the peak bytes allocated for Python objects and NumPy arrays."""
    tracemalloc.start()
    try:
        return action(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def timestamp_at_hour(hour: int) -> datetime:
    """Return a UTC timestamp at the given hour of a fixed date, for use as a fetch time."""
    return datetime(2025, 1, 1, hour, tzinfo=UTC)


def table(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Build a DataFrame from tuples and a schema string such as ``"a int; b string"``."""
    return literal_table(
        spark, rows, dict(column.strip().split(" ", 1) for column in schema.split(";"))
    )


def raw(spark: SparkSession, table_name: str, rows: Iterable) -> DataFrame:
    """Build a DataFrame with a raw table's schema. Columns omitted from a row mapping are null."""
    return literal_table(spark, rows, RAW_SCHEMAS[table_name])


def write_raw(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file with a raw table's schema."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[sql_type]
            for column, sql_type in RAW_SCHEMAS[table_name].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_input_folder(folder: Path, **tables: Iterable[Mapping] | None) -> str:
    """Write the raw input tables to a folder. Omitted tables are written empty; tables set to None are skipped."""
    for table_name in RAW_SCHEMAS:
        if tables.get(table_name, []) is not None:
            write_raw(
                folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
            )
    return str(folder)


def read_latest_version(spark: SparkSession, folder: Path) -> DataFrame:
    """Read the latest version of a stored table directly from Parquet, as an external consumer would."""
    return spark.read.parquet(str(max(Path(folder).glob("version-*"))))


def to_records(rows: DataFrame | pa.Table) -> list[dict]:
    """Convert a DataFrame or Arrow table to a list of dicts."""
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def index_by_key(rows: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to a column value, or to a tuple if several columns are given. Keys must be unique."""
    records = to_records(rows)
    values_by_key = {
        row[key]: (
            row[columns[0]] if len(columns) == 1 else tuple(row[c] for c in columns)
        )
        for row in records
    }
    assert len(values_by_key) == len(records), f"{key} repeats"
    return values_by_key


def final_plan(rows: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def run_duckdb_sql(
    folder: str, query_name: str, tables: Iterable[str] = RAW_SCHEMAS
) -> pa.Table:
    """Run one of the library's plain SQL statements in DuckDB."""
    with duckdb.connect() as connection:
        for raw_table in tables:
            connection.read_parquet(f"{folder}/{raw_table}.parquet").create_view(
                raw_table
            )
        return connection.sql(plain_sql.build_statement(query_name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert len(actual) == len(expected)

    def sort_key(row: dict) -> str:
        exact_values = [
            value
            for value in row.values()
            if value is not None and not isinstance(value, float | datetime)
        ]
        return str(exact_values)

    for actual_row, expected_row in zip(
        sorted(to_records(actual), key=sort_key),
        sorted(to_records(expected), key=sort_key),
    ):
        for column, value in actual_row.items():
            both_floats = isinstance(value, float) and isinstance(
                expected_row[column], float
            )
            is_match = (
                math.isclose(value, expected_row[column], abs_tol=1e-13)
                if both_floats
                else value == expected_row[column]
            )
            assert is_match, f"{column} differs: {actual_row} against {expected_row}"
