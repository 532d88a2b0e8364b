"""Shared storage for checkpoints and intermediate tables.

Reused results are persisted here rather than cached in executor memory, so losing an executor
only requires retrying its running tasks.
"""

import atexit
import shutil
import tempfile
import uuid
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Hex strings need entropy coding: zstd level 1 is as fast as the default codec and halves the file size.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# Skip the _SUCCESS marker for output that is only read after the write has returned.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Jobs that start concurrently must resolve to the same folder.
_SHARED_FOLDER_LOCK = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder that is
    deleted on process exit.
    """
    context = spark.sparkContext
    with _SHARED_FOLDER_LOCK:
        checkpoint_dir = context.getCheckpointDir()
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if not folder:
            if context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="hexloom-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if not checkpoint_dir:
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to Parquet and reading it back.

    Unlike ``checkpoint``, this allows column pruning and gives the optimizer accurate size statistics.
    Iterative self-joins need this: a checkpoint keeps the size estimate, which every iteration squares.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.options(**PARQUET_OPTIONS, **NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def observe(rows: DataFrame, **aggregates: str) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that the next action computes without an extra pass over the data."""
    observation = Observation()
    columns = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return rows.observe(observation, *columns), observation
