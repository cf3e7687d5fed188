"""Streaming file sources for the raw inputs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.jobs.workspace import Workspace
from openbell.sources import files
from openbell.sources.raw import decode_text_files
from openbell.sources.schemas import RAW_SCHEMAS, to_ddl

MAX_BATCH_BYTES_SETTING = "spark.openbell.maxBatchBytes"
DEFAULT_MAX_BATCH_BYTES = 64 * 2**30
BACKLOG_BATCHES = 3

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# The column that defines each input's arrival order.
_ARRIVAL_ORDER_COLUMNS = {
    "listings": "listing_id",
    "calendar_pages": "fetched_at",
    "price_bars": "fetched_at",
    "prospectus_files": "modified_at",
}


def get_text_folder(workspace: Workspace, name: str) -> str | None:
    """Return the input's path if it is a folder of plain text files, otherwise None."""
    workspace.raw.require(name)
    path = workspace.raw.path(name)
    return None if path.endswith((".parquet", ".csv")) else path


def read_input_stream(workspace: Workspace, name: str) -> DataFrame:
    """Stream an input with its declared schema, in micro-batches of bounded size.

    Folders of Parquet or text files are streamed in place. Spark cannot stream a growing CSV or
    single Parquet file, so each call copies its new rows to an inbox folder and streams that instead.
    """
    spark = workspace.spark
    path = workspace.raw.path(name)
    if get_text_folder(workspace, name):
        return decode_text_files(
            _read_file_stream(spark, path, "binaryFile", _BINARY_FILE_SCHEMA)
        )
    if not (path.endswith(".parquet") and files.is_directory(spark, path)):
        path = _append_to_inbox(workspace, name)
    return _read_file_stream(spark, path, "parquet", to_ddl(RAW_SCHEMAS[name]))


def _read_file_stream(
    spark: SparkSession, folder: str, file_format: str, schema: str
) -> DataFrame:
    """Stream a folder within the configured bytes per trigger, splitting even a small backlog into several batches."""
    max_batch_bytes = int(
        spark.conf.get(MAX_BATCH_BYTES_SETTING, str(DEFAULT_MAX_BATCH_BYTES))
    )
    backlog_batch_bytes = math.ceil(
        files.get_size_bytes(spark, folder) / BACKLOG_BATCHES
    )
    # By default Spark ignores files that are more than a week older than the newest file.
    options = {
        "maxBytesPerTrigger": min(
            backlog_batch_bytes or max_batch_bytes, max_batch_bytes
        ),
        "maxFileAge": "36500d",
    }
    return spark.readStream.load(folder, file_format, schema, **options)


def _append_to_inbox(workspace: Workspace, name: str) -> str:
    """Append the input's new rows to its inbox and return the inbox path. Text files are matched by file name."""
    spark = workspace.spark
    df = workspace.raw[name]
    inbox_path = f"{workspace.folder}/streams/inbox/{name}"
    n_files = max(BACKLOG_BATCHES, df.rdd.getNumPartitions())
    if files.exists(spark, inbox_path):
        join_key = F.struct("file_name" if "file_name" in df.columns else "*").alias(
            "_identity"
        )
        existing_keys_df = (
            spark.read.schema(df.schema).parquet(inbox_path).select(join_key).distinct()
        )
        df = (
            df.select("*", join_key)
            .join(existing_keys_df, "_identity", "left_anti")
            .drop("_identity")
        )
    df.repartitionByRange(
        n_files, _ARRIVAL_ORDER_COLUMNS[name], F.xxhash64(*df.columns)
    ).write.parquet(inbox_path, "append")
    return inbox_path
