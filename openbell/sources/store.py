"""Versioned result tables that an interrupted write cannot corrupt.

Each write goes to a new ``version-N`` folder, which is committed only once Spark writes its success marker.
Until then readers see the previous version, so a job can safely read the table it is overwriting.
Nothing is deleted here; ``superseded_folders`` lists the folders that a retention job can remove.
"""

import hashlib
import json
import posixpath
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.sources import files
from openbell.sources.literals import literal_table
from openbell.sources.schemas import Schema, to_ddl

# Standard CSV that preserves quotes, whitespace and line breaks inside values. An empty field is null.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

MAX_DELTAS = 8

_VERSION_PREFIX = "version-"
_METADATA_FILE = "_note.json"
_ATTACHMENTS_DIR = "_attachments"
_PARTITION_COLUMN = "part"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class _VersionedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format
        self._options = CSV_OPTIONS if file_format == "csv" else {}
        self._last_written = 0

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current() is not None

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version:09d}"

    def _is_complete(self, folder: str) -> bool:
        return files.exists(self.spark, f"{folder}/_SUCCESS")

    def _versions(self) -> list[str]:
        names = files.list_child_names(self.spark, self.path)
        return [
            f"{self.path}/{name}" for name in names if name.startswith(_VERSION_PREFIX)
        ]

    def _recent_versions(self) -> list[str]:
        """Return this writer's last version if it is committed and still the latest; otherwise list all versions."""
        last_folder = self._folder(self._last_written)
        next_folder = self._folder(self._last_written + 1)
        is_latest = (
            self._last_written
            and self._is_complete(last_folder)
            and not files.exists(self.spark, next_folder)
        )
        return [last_folder] if is_latest else self._versions()

    def _current(self) -> str | None:
        return next(filter(self._is_complete, reversed(self._recent_versions())), None)

    def _note(self, folder: str) -> dict:
        return json.loads(files.read_text(self.spark, f"{folder}/{_METADATA_FILE}"))

    def _claim_version(self, metadata: Mapping) -> str:
        """Reserve the next version by writing its metadata file first, so every committed version has one."""
        self._last_written = 1 + max(
            (int(folder.rpartition("-")[2]) for folder in self._recent_versions()),
            default=0,
        )
        folder = self._folder(self._last_written)
        files.write_text(self.spark, f"{folder}/{_METADATA_FILE}", json.dumps(metadata))
        return folder

    def _write(self, rows: DataFrame, folder: str, *partition_by: str) -> None:
        writer = rows.write.options(**self._options, **_SUCCESS_MARKER_OPTIONS)
        writer.save(folder, self.file_format, "append", list(partition_by))

    def _load(self, folders: list[str]) -> DataFrame:
        if not folders:
            return literal_table(self.spark, [], self.schema)
        return self.spark.read.load(
            folders, self.file_format, to_ddl(self.schema), **self._options
        )


class SnapshotTable(_VersionedTable):
    """A Parquet or CSV table that is fully overwritten on each write and records its source lineage."""

    def current_folder(self) -> str:
        """Return the folder of the latest committed version."""
        folder = self._current()
        if folder is None:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        return folder

    def read(self) -> DataFrame:
        """Read the table with its declared schema."""
        return self._read_version(self.current_folder())

    def stamps(self) -> dict[str, str]:
        """Map the table name to a fingerprint of its current version. Empty if the table does not exist."""
        folder = self._current()
        return (
            {
                posixpath.basename(self.path): files.get_path_fingerprint(
                    self.spark, folder
                )
            }
            if folder
            else {}
        )

    def made_from(self) -> dict:
        """Return the lineage last recorded by ``replace``. A manually added version inherits it."""
        committed = filter(self._is_complete, reversed(self._versions()))
        return next(
            (
                self._note(folder)
                for folder in committed
                if files.exists(self.spark, f"{folder}/{_METADATA_FILE}")
            ),
            {},
        )

    def read_or_build(
        self, build: Callable[[], object], sources: Callable[[], Mapping]
    ) -> DataFrame:
        """Read the table, first calling ``build`` if the table is missing or one of its sources has changed.

        A removed source does not trigger a rebuild, and a table with no recorded lineage is read as is.
        """
        lineage = self.made_from()
        if not self.exists() or (
            lineage
            and any(
                lineage.get(name) != fingerprint
                for name, fingerprint in sources().items()
            )
        ):
            build()
        return self.read()

    def replace(
        self,
        rows: DataFrame,
        lineage: Mapping | None = None,
        attach: Callable[[str], object] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back. ``lineage`` defaults to that of the previous version.

        ``attach`` is called first with a folder for extra files, which are committed together with the rows.
        """
        folder = self._claim_version(self.made_from() if lineage is None else lineage)
        if attach:
            attach(f"{folder}/{_ATTACHMENTS_DIR}")
        self._write_version(rows.select(*self.schema), folder)
        return self._read_version(folder)

    def read_with_attachments(self) -> tuple[DataFrame, str]:
        """Return the rows of the latest committed version and the attachments folder of that same version."""
        folder = self.current_folder()
        return self._read_version(folder), f"{folder}/{_ATTACHMENTS_DIR}"

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers will never use."""
        current = self._current() or ""
        return [folder for folder in self._versions() if folder < current]

    def _write_version(self, rows: DataFrame, folder: str) -> None:
        self._write(rows, folder)

    def _read_version(self, folder: str) -> DataFrame:
        return self._load([folder])


class PartitionedSnapshotTable(SnapshotTable):
    """A Parquet snapshot table partitioned by the ``divider`` column to allow partition pruning.

    The partition column is either a schema column or one derived from the ``value`` expression.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        divider: str,
        value: Column | None = None,
    ):
        super().__init__(spark, path, schema)
        self._divider = divider
        self._value = F.col(divider) if value is None else value

    def read_only(self, *partition_values: object) -> DataFrame:
        """Read only the given partitions. Equivalent to filtering on the partition column if it is in the schema."""
        return (
            self._divided(self.current_folder())
            .where(F.col(self._divider).isin(*partition_values))
            .select(*self.schema)
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return rows

    def _write_version(self, rows: DataFrame, folder: str) -> None:
        self._write(
            self._arranged(rows.withColumn(self._divider, self._value)),
            folder,
            self._divider,
        )

    def _divided(self, folder: str) -> DataFrame:
        schema = (
            literal_table(self.spark, [], self.schema)
            .withColumn(self._divider, self._value)
            .schema
        )
        return self.spark.read.schema(schema).parquet(folder)

    def _read_version(self, folder: str) -> DataFrame:
        return self._divided(folder).select(*self.schema)


class YearPartitionedTable(PartitionedSnapshotTable):
    """A table of listings partitioned by ipo_year, which is derived from ipo_date."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        super().__init__(spark, path, schema, "ipo_year", F.year("ipo_date"))

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that a small partition is written as one file and a large one is split across tasks."""
        return rows.hint("rebalance", self._divider)


class BucketedTable(SnapshotTable):
    """A Parquet table that is bucketed by its first column, and sorted by the first two within each bucket.

    Joins and windows on the bucket column do not shuffle this table. Each version is registered on use as
    an external table in the session catalog, so no persistent metastore is required.
    """

    def replace(
        self,
        rows: DataFrame,
        lineage: Mapping | None = None,
        attach: Callable[[str], object] | None = None,
    ) -> DataFrame:
        """Overwrite the table as in ``SnapshotTable.replace``, writing one single-file bucket per shuffle partition."""
        bucket_spec = {
            "n_buckets": int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        }
        return super().replace(
            rows,
            {**(self.made_from() if lineage is None else lineage), **bucket_spec},
            attach,
        )

    def _entered(self, folder: str) -> str:
        bucket_column, sort_column, *_ = self.schema
        version_id = f"{folder} {files.get_path_fingerprint(self.spark, f'{folder}/{_METADATA_FILE}')}"
        table_name = f"{posixpath.basename(self.path)}_{hashlib.sha256(version_id.encode()).hexdigest()[:16]}"
        bucket_clause = f"CLUSTERED BY ({bucket_column}) SORTED BY ({bucket_column}, {sort_column}) INTO {self._note(folder)['n_buckets']} BUCKETS"
        options = ", ".join(
            f"'{option}' '{value}'" for option, value in _SUCCESS_MARKER_OPTIONS.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{table_name}` ({to_ddl(self.schema)}) USING parquet OPTIONS ({options}) {bucket_clause}"
            " LOCATION :folder",
            {"folder": files.qualify_path(self.spark, folder)},
        )
        return table_name

    def _write_version(self, rows: DataFrame, folder: str) -> None:
        rows.repartition(
            self._note(folder)["n_buckets"], rows.columns[0]
        ).write.insertInto(self._entered(folder))

    def _read_version(self, folder: str) -> DataFrame:
        return self.spark.table(self._entered(folder))


class PartitionOverwriteTable(_VersionedTable):
    """A Parquet table whose partitions are overwritten individually, leaving the others untouched.

    Each version's manifest lists the older folders still in use, so readers only need the latest manifest.
    """

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all partitions or only the named ones. A table that was never written reads as empty."""
        manifest = self._manifest()
        return self._read(
            [
                manifest[name]
                for name in manifest
                if partitions is None or name in partitions
            ]
        )

    def partitions(self) -> list[str]:
        """Return the names of the non-empty partitions."""
        return list(self._manifest())

    def replace_partition(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite one partition with ``rows`` and read it back."""
        other_partitions = {
            partition: folders
            for partition, folders in self._manifest().items()
            if partition != name
        }
        self._write(
            rows.select(*self.schema, F.lit(name).alias(_PARTITION_COLUMN)),
            self._claim_version(other_partitions),
            _PARTITION_COLUMN,
        )
        return self.read([name])

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers will never use."""
        current, stale = self._current() or "", []
        in_use = {
            f"{self.path}/{folder}"
            for folders in self._manifest().values()
            for folder in folders
        }
        for version in (version for version in self._versions() if version < current):
            partition_paths = [
                f"{version}/{child}" for child in self._partition_folders(version)
            ]
            stale += (
                [version]
                if in_use.isdisjoint(partition_paths)
                else [folder for folder in partition_paths if folder not in in_use]
            )
        return stale

    def _partition_folders(self, version: str) -> list[str]:
        return [
            child
            for child in files.list_child_names(self.spark, version)
            if child.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _manifest(self) -> dict[str, list[str]]:
        """Map each partition name to its data folders, relative to the table path."""
        version = self._current()
        if version is None:
            return {}
        manifest = self._note(version)
        for child in self._partition_folders(version):
            manifest.setdefault(child.partition("=")[2], []).append(
                f"{posixpath.basename(version)}/{child}"
            )
        return manifest

    def _read(self, partitions: Sequence[Sequence[str]]) -> DataFrame:
        return self._load(
            [f"{self.path}/{folder}" for folders in partitions for folder in folders]
        )


class UpsertTable(PartitionOverwriteTable):
    """A merge-on-read table with one row per key, partitioned by the month of ``date``, which is part of the key.

    ``merge`` deduplicates rows to one per key. Changes are appended to their partition as deltas and merged on
    read, so a late row costs one small file. A partition is compacted only once it has ``MAX_DELTAS`` deltas.

    Each delta has at most one row per key, so map-side aggregation gains little and may sort a task's entire
    input. Pass ``key`` to shuffle the stored rows before merging, into partitions of Spark's advisory size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        date: str,
        merge: Callable[[DataFrame], DataFrame],
        key: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._month = F.coalesce(
            F.trunc(date, "month").cast("string"), F.lit("undated")
        ).alias(_PARTITION_COLUMN)
        self._merge, self._key = merge, key

    def upsert(self, changes_df: DataFrame) -> None:
        """Merge changes into the table. This operation is idempotent."""
        manifest = self._manifest()
        partitions_to_compact = [
            manifest.pop(name)
            for name in list(manifest)
            if len(manifest[name]) >= MAX_DELTAS
        ]
        merged_df = self._merge(
            super()
            ._read(partitions_to_compact)
            .unionByName(changes_df.select(*self.schema))
        )
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        output_df = merged_df.select(*self.schema, self._month).hint(
            "rebalance", _PARTITION_COLUMN
        )
        self._write(output_df, self._claim_version(manifest), _PARTITION_COLUMN)

    def _read(self, partitions: Sequence[Sequence[str]]) -> DataFrame:
        compacted_df = super()._read(
            [folders for folders in partitions if len(folders) == 1]
        )
        deltas_df = super()._read(
            [folders for folders in partitions if len(folders) > 1]
        )
        merge_input_df = deltas_df.repartition(*self._key) if self._key else deltas_df
        return compacted_df.unionByName(
            self._merge(merge_input_df).select(*self.schema)
        )
