"""Checkpointing and staging of intermediate results, so they survive executor loss.

All data is written to the shared directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
import threading
import uuid
from urllib.parse import urlsplit
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from openbell.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_dir_lock = threading.Lock()
_checkpoints: WeakSet[DataFrame] = WeakSet()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory and ensure the SparkContext's checkpoint directory is set.

    Only local mode may fall back to a temporary directory, because other nodes in a cluster
    could not read it.
    """
    sc = spark.sparkContext
    with _scratch_dir_lock:
        checkpoint_dir = sc.getCheckpointDir()
        scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if not scratch_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            scratch_dir = tempfile.mkdtemp(prefix="openbell-")
        if (
            not checkpoint_dir
            or urlsplit(scratch_dir).path.strip("./") not in checkpoint_dir
        ):
            sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Best for narrow rows that are read back in full.

    A DataFrame previously returned by this function is not checkpointed again.
    """
    if rows not in _checkpoints:
        get_scratch_dir(rows.sparkSession)
        rows = rows.checkpoint()
        _checkpoints.add(rows)
    return rows


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table that is deleted when the application exits.

    Best for wide or large rows: later scans benefit from column pruning, and joins are
    planned using the table's actual size.
    """
    spark = rows.sparkSession
    staging_path = new_scratch_path(spark, "stage")
    rows.write.parquet(staging_path)
    files.delete_on_exit(spark, staging_path)
    return spark.read.schema(rows.schema).parquet(staging_path)
