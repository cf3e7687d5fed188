"""Input and output table locations shared by the jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from openbell.jobs.model_store import ModelStore
from openbell.jobs.text_store import TextStore
from openbell.plans.calendar import CALENDAR_SCHEMA
from openbell.plans.cleaning import CLEAN_SCHEMA
from openbell.plans.features import FEATURES_SCHEMA
from openbell.plans.market import MARKET_SERIES_SCHEMA
from openbell.plans.master import MASTER_SCHEMA, REFRESHED_SCHEMA
from openbell.plans.prices import CLOSES_SCHEMA
from openbell.plans.prospectuses import TEXT_FEATURES_SCHEMA
from openbell.plans.scoring import STATISTICS_SCHEMA
from openbell.sources import delimited
from openbell.sources.literals import literal_table
from openbell.sources.raw import RawTables
from openbell.sources.schemas import DELIVERED_SCHEMAS, LISTINGS_SCHEMA, Schema
from openbell.sources.scratch import new_scratch_path
from openbell.sources.store import (
    BucketedTable,
    PartitionedSnapshotTable,
    SnapshotTable,
    YearPartitionedTable,
)


class Workspace:
    """A study's raw inputs and the intermediate tables shared between its jobs."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.raw = RawTables(spark, data_dir, typed_copy=self._sound_lines)
        self.folder = output_dir or new_scratch_path(spark, "study")
        self.calendar = self.table("calendar", CALENDAR_SCHEMA, "csv")
        self.refreshed = self.table(
            "refreshed_listings", REFRESHED_SCHEMA | {"pending": "boolean"}
        )
        self.texts = TextStore(spark, f"{self.folder}/texts")
        self.market = self.table("market_series", MARKET_SERIES_SCHEMA, "csv")
        self.master = self.table("master_listings", MASTER_SCHEMA, "csv")
        self.clean = self.yearly_table(
            "clean_listings", CLEAN_SCHEMA | {"exchange_indicators": "map<string, int>"}
        )
        self.features = self.yearly_table("features", FEATURES_SCHEMA)
        self.text_features = self.table("text_features", TEXT_FEATURES_SCHEMA)
        self.closes = BucketedTable(spark, f"{self.folder}/closes", CLOSES_SCHEMA)
        self.return_model = self.table("return_model", STATISTICS_SCHEMA)
        self.return_models = ModelStore(spark, f"{self.folder}/return_models")

    def run(self, job: Callable[..., DataFrame], **options: object) -> DataFrame:
        """Run another job on the same inputs and output folder."""
        return job(self.spark, self.raw.folder, self.folder, **options)

    def table(
        self, name: str, schema: Schema, file_format: str = "parquet"
    ) -> SnapshotTable:
        """Return a snapshot table in the output folder."""
        return SnapshotTable(self.spark, f"{self.folder}/{name}", schema, file_format)

    def yearly_table(self, name: str, schema: Schema) -> YearPartitionedTable:
        """Return a listings table in the output folder, partitioned by year."""
        return YearPartitionedTable(self.spark, f"{self.folder}/{name}", schema)

    def divided_table(
        self, name: str, schema: Schema, partition_column: str
    ) -> PartitionedSnapshotTable:
        """Return a table in the output folder, partitioned by ``partition_column``."""
        return PartitionedSnapshotTable(
            self.spark, f"{self.folder}/{name}", schema, partition_column
        )

    def loaded_lines(self, name: str, schema: Schema) -> PartitionedSnapshotTable:
        """Return the table of loaded lines for a CSV input, partitioned by parse status."""
        return self.divided_table(
            f"loaded/{name}", {**schema, **delimited.PARSE_STATUS_SCHEMA}, "status"
        )

    def publish(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write a final result, overwriting any previous version, and return the stored table."""
        return self.table(name, dict(df.dtypes), file_format).replace(df)

    def inputs(self) -> RawTables:
        """Return the raw inputs, with listings and texts reflecting earlier jobs and manual corrections."""
        texts_name = "prospectus_files"
        tables = self.raw.substituting(
            texts_name, lambda: self.texts.on_top_of(self.raw.or_empty(texts_name))
        )
        if self.master.exists() or self.refreshed.exists():
            tables = tables.substituting(
                "listings", lambda: self._listings().select(*LISTINGS_SCHEMA)
            )
        return tables

    def text_stamps(self) -> dict[str, str]:
        """Return version stamps that change whenever a text is added to the raw input or the text store."""
        return self.raw.stamps("prospectus_files") | self.texts.stamps()

    def pending_changes(self) -> DataFrame:
        """Return the listings inserted or updated by refreshes but not yet merged into the master table."""
        is_merged = self.refreshed.stamps().items() <= self.master.made_from().items()
        return (
            literal_table(self.spark, [], LISTINGS_SCHEMA)
            if is_merged
            else self.refreshed.read().where("pending")
        )

    def _sound_lines(self, name: str) -> DataFrame | None:
        """Return the valid typed rows of a CSV input, or None if it was never loaded or has changed since."""
        loaded_table = self.loaded_lines(name, DELIVERED_SCHEMAS[name])
        return (
            loaded_table.read_only(delimited.OK)
            if loaded_table.made_from() == self.raw.stamps(name)
            else None
        )

    def _listings(self) -> DataFrame:
        if not self.master.exists():
            return self.refreshed.read()
        changes = self.pending_changes().select(*LISTINGS_SCHEMA)
        return (
            self.master.read()
            .select(*LISTINGS_SCHEMA)
            .join(changes, "listing_id", "left_anti")
            .unionByName(changes)
        )
