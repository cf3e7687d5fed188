"""Readers for a study's raw inputs: Parquet tables, CSV files or a directory of text files."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.session import repartition_if_small, configure_arrow_batch_size
from openbell.sources import files
from openbell.sources.delimited import (
    default_for_missing_column,
    resolve_column_indices,
    cast_field,
)
from openbell.sources.literals import literal_table
from openbell.sources.schemas import RAW_SCHEMAS, Schema, to_ddl
from openbell.sources.scratch import checkpoint

log = logging.getLogger(__name__)

SPLIT_CSV_SETTING = "spark.openbell.splitCsvFiles"

# Unique keys for repartitioning tables whose rows take far longer to parse than to read.
_REPARTITION_KEYS = {
    "prospectus_files": "file_name",
    "calendar_pages": "page_id",
    "issuer_directory": "chunk_id",
}


class MissingInputError(FileNotFoundError):
    """Raised when a required input is missing from the input directory."""


@dataclass(frozen=True)
class RawTables:
    """Raw input tables, stored in one directory as ``<name>.parquet`` or ``<name>.csv``.

    Prospectuses may also be plain text files in a ``prospectus_files`` subdirectory. Tables are
    resolved lazily. If ``typed_copy`` returns a DataFrame for a CSV input, it is used instead of the CSV.
    Several inputs contain full documents, so ``configure_arrow_batch_size`` is applied to the session.
    """

    spark: SparkSession
    folder: str
    substitutes: Mapping[str, Callable[[], DataFrame]] = field(default_factory=dict)
    typed_copy: Callable[[str], DataFrame | None] = lambda name: None

    def __post_init__(self) -> None:
        configure_arrow_batch_size(self.spark)

    def __contains__(self, name: str) -> bool:
        return name in self.substitutes or self.path(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self.substitutes[name]()
            if name in self.substitutes
            else self.read(name, RAW_SCHEMAS[name])
        )

    def read(self, name: str, schema: Schema) -> DataFrame:
        """Read the ``schema`` columns of an input from storage, ignoring ``substitutes``."""
        self.require(name)
        path = self.path(name)
        if path.endswith(".parquet"):
            df = self.spark.read.schema(to_ddl(schema)).parquet(path)
        elif path.endswith(".csv"):
            typed_df = self.typed_copy(name)
            df = (
                read_csv(self.spark, path, schema)
                if typed_df is None
                else typed_df.select(*schema)
            )
        else:
            return read_text_folder(self.spark, path)
        return (
            repartition_if_small(df, _REPARTITION_KEYS[name])
            if name in _REPARTITION_KEYS
            else df
        )

    def require(self, *names: str) -> None:
        """Fail fast with ``MissingInputError`` if an input is missing, rather than hours into a job."""
        for name in names:
            if name not in self:
                raise MissingInputError(
                    f"Input {name} is missing: {self.folder} has no {name}.parquet or {name}.csv."
                )

    def or_empty(self, name: str) -> DataFrame:
        """Read an optional input. If it is missing, log a warning and return an empty DataFrame."""
        if name in self:
            return self[name]
        log.warning("Input %s is missing; going on as if it were empty.", name)
        return literal_table(self.spark, [], RAW_SCHEMAS[name])

    def substituting(self, name: str, loader: Callable[[], DataFrame]) -> "RawTables":
        """Return a copy with one input overridden by ``loader``, which is called lazily and memoized."""
        return replace(self, substitutes={**self.substitutes, name: cache(loader)})

    def without(self, *names: str) -> "RawTables":
        """Return a copy with the given inputs replaced by empty tables."""
        empty_loaders = {
            name: partial(literal_table, self.spark, [], RAW_SCHEMAS[name])
            for name in names
        }
        return replace(self, substitutes={**self.substitutes, **empty_loaders})

    def stamps(self, *names: str) -> dict[str, str]:
        """Return a change-detection fingerprint for each of the given inputs that exists."""
        return {
            name: files.get_path_fingerprint(self.spark, path)
            for name in names
            if (path := self.path(name))
        }

    def path(self, name: str) -> str | None:
        """Return the path of an input, or None if it does not exist."""
        suffixes = (
            (".parquet", ".csv", "")
            if name == "prospectus_files"
            else (".parquet", ".csv")
        )
        candidate_paths = (f"{self.folder}/{name}{suffix}" for suffix in suffixes)
        return next(
            (path for path in candidate_paths if files.exists(self.spark, path)), None
        )


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a manually maintained CSV file into a declared schema.

    Columns are matched by header, ignoring order, case and underscores. Missing columns and values
    that fail to cast become null; a missing ``listing_id`` is generated in line order.
    Multiline quoted values are supported by default, which prevents Spark from splitting the file.
    If there are none, set ``SPLIT_CSV_SETTING`` to true to read large files in parallel.
    """
    multiline = spark.conf.get(SPLIT_CSV_SETTING, "false").lower() != "true"
    raw_df = spark.read.csv(path, header=True, escape='"', multiLine=multiline)
    column_indices = resolve_column_indices(raw_df.columns, schema)

    def parse_column(name: str, sql_type: str) -> Column:
        return (
            cast_field(raw_df[f"`{raw_df.columns[column_indices[name]]}`"], sql_type)
            if name in column_indices
            else default_for_missing_column(name, sql_type)
        )

    return raw_df.select(
        [parse_column(name, sql_type).alias(name) for name, sql_type in schema.items()]
    )


def _file_name_column() -> Column:
    return F.substring_index("path", "/", -1).alias("file_name")


def decode_text_files(binary_files: DataFrame) -> DataFrame:
    """Decode batch or streaming binary files as UTF-8, replacing invalid bytes. Returns file_name, modified_at and body."""
    body = F.make_valid_utf8(F.col("content").cast("string"))
    return binary_files.select(
        _file_name_column(),
        F.col("modificationTime").alias("modified_at"),
        body.alias("body"),
    )


def read_empty_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return a row for each empty file. Spark's scans skip these, but an empty section differs from a missing one."""
    # Checkpoint the file listing first, so a file that arrives later is not mistaken for an empty one.
    listed_files = checkpoint(
        files.list_file_paths(spark, directory).select(_file_name_column())
    )
    scanned_files = (
        spark.read.format("binaryFile").load(directory).select(_file_name_column())
    )
    empty_files = listed_files.join(scanned_files, "file_name", "left_anti")
    return empty_files.withColumns(
        {"modified_at": F.lit(None).cast("timestamp"), "body": F.lit("")}
    )


def read_text_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of text files into one row per file, including empty files."""
    return decode_text_files(
        spark.read.format("binaryFile").load(directory)
    ).unionByName(read_empty_files(spark, directory))
