"""Streaming jobs that process all available input, stop, and return their output table.

When rerun with the same output folder, each job resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from openbell.jobs.workspace import Workspace
from openbell.plans import master, tone
from openbell.plans.prices import PRICE_METRICS_SCHEMA
from openbell.sources.literals import literal_table
from openbell.sources.raw import read_empty_files
from openbell.sources.store import PartitionOverwriteTable, SnapshotTable
from openbell.streaming import writers
from openbell.streaming.arrivals import read_input_stream, get_text_folder


def _run(
    writer: DataStreamWriter, table: PartitionOverwriteTable | SnapshotTable
) -> DataFrame:
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{table.path}/_checkpoint"
    ).awaitTermination()
    return (
        table.read() if table.exists() else literal_table(table.spark, [], table.schema)
    )


def stream_latest_closes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the latest close per ticker and day from new price bars and corrections."""
    workspace = Workspace(spark, data_dir, output_dir)
    table = writers.get_closes_table(spark, f"{workspace.folder}/streams/latest_closes")
    return _run(
        writers.upsert_latest_closes(read_input_stream(workspace, "price_bars"), table),
        table,
    )


def stream_listing_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each listing's first close and returns from new price bars and corrections."""
    workspace = Workspace(spark, data_dir, output_dir)
    table = writers.get_returns_table(
        spark, f"{workspace.folder}/streams/listing_returns"
    )
    writer = writers.upsert_listing_returns(
        read_input_stream(workspace, "price_bars"),
        master.build_deals(workspace.raw["listings"]),
        table,
    )
    return _run(writer, table).select(*PRICE_METRICS_SCHEMA)


def stream_calendar_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the listing calendar from newly scraped pages."""
    workspace = Workspace(spark, data_dir, output_dir)
    table = writers.get_calendar_table(spark, f"{workspace.folder}/streams/calendar")
    return _run(
        writers.upsert_listing_calendar(
            read_input_stream(workspace, "calendar_pages"), table
        ),
        table,
    )


def stream_prospectus_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the tone and readability of new prospectus texts."""
    workspace = Workspace(spark, data_dir, output_dir)
    table = PartitionOverwriteTable(
        spark,
        f"{workspace.folder}/streams/prospectus_scores",
        writers.PROSPECTUS_SCORES_SCHEMA,
    )
    files_df = read_input_stream(workspace, "prospectus_files")
    dictionary_df = workspace.raw["tone_dictionary"]
    scores_df = _run(
        writers.append_prospectus_scores(files_df, dictionary_df, table), table
    )
    if folder := get_text_folder(workspace, "prospectus_files"):
        unscored_df = read_empty_files(spark, folder).join(
            scores_df, "file_name", "left_anti"
        )
        table.replace_partition(
            f"empty-{len(table.partitions())}",
            tone.compute_text_scores(unscored_df, dictionary_df),
        )
    return table.read()


def stream_trailing_listing_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the daily and trailing 90-day listing counts used as the hot-market signal."""
    workspace = Workspace(spark, data_dir, output_dir)
    table = workspace.table("streams/listing_counts", writers.LISTING_COUNTS_SCHEMA)
    return _run(
        writers.write_trailing_listing_counts(
            read_input_stream(workspace, "listings"), table
        ),
        table,
    )
