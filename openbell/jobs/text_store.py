"""Storage for prospectus texts that jobs add on top of the raw input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.operators.joins import broadcast_if_small
from openbell.sources.schemas import RAW_SCHEMAS
from openbell.sources.store import PartitionOverwriteTable

_PROSPECTUS_FILES_TABLE = RAW_SCHEMAS["prospectus_files"]


class TextStore:
    """Append-only text store. Each batch is written atomically as a new generation."""

    def __init__(self, spark: SparkSession, path: str):
        self._added = PartitionOverwriteTable(
            spark,
            path,
            {**_PROSPECTUS_FILES_TABLE, "n_chars": "bigint", "generation": "int"},
        )

    def add(self, texts: DataFrame) -> DataFrame:
        """Append (file_name, body) rows, superseding older texts with the same name, and return them with n_chars."""
        generation = len(self._added.partitions()) + 1
        metadata_columns = {
            "modified_at": F.current_timestamp(),
            "n_chars": F.length("body").cast("bigint"),
            "generation": F.lit(generation),
        }
        return self._added.replace_partition(
            str(generation), texts.withColumns(metadata_columns)
        )

    def stamps(self) -> dict[str, str]:
        """Return a version stamp that changes with every append."""
        return {"added_texts": f"{len(self._added.partitions())} generations"}

    def on_top_of(self, base_df: DataFrame) -> DataFrame:
        """Union the base and added texts, keeping the latest generation of each file name.

        Duplicates are detected without reading the bodies. If few enough to broadcast, the texts are not shuffled.
        """
        if not self._added.partitions():
            return base_df
        all_texts = base_df.withColumn("generation", F.lit(0)).unionByName(
            self._added.read().drop("n_chars")
        )
        generation_ranges = all_texts.groupBy("file_name").agg(
            F.min("generation").alias("oldest"), F.max("generation").alias("newest")
        )
        duplicates = broadcast_if_small(
            generation_ranges.where("oldest < newest").drop("oldest")
        )
        return (
            all_texts.join(duplicates, "file_name", "left")
            .where("newest is null or generation = newest")
            .select(*_PROSPECTUS_FILES_TABLE)
        )
