"""Streaming file sources for the raw tables."""

from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.sources.raw import RawTable
from hexloom.sources.workspace import PARQUET_OPTIONS, new_scratch_path

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession, table: RawTable, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder, which may start out empty."""
    has_files = bool(spark.read.schema(table.schema).parquet(path).inputFiles())
    reader = spark.readStream.schema(
        table.file_schema(spark, path) if has_files else table.schema
    )
    return table.conform(
        reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
        ).parquet(path)
    )


def replay(
    spark: SparkSession, table: RawTable, folder: str, batches: int = 3
) -> DataFrame:
    """Replay a table's historical data as a stream of approximately ``batches`` micro-batches.

    A batch reads whole files, so a table with too few is first split into smaller files.
    """
    df = table.read(spark, folder)
    path = table.path(folder)
    if len(df.inputFiles()) < max(batches, 2):
        path = new_scratch_path(spark, table.name)
        df.write.options(
            maxRecordsPerFile=ceil(df.count() / batches), **PARQUET_OPTIONS
        ).parquet(path)
        df = spark.read.schema(table.schema).parquet(path)
    return read_parquet_stream(spark, table, path, ceil(len(df.inputFiles()) / batches))


def split_time_ranges(df: DataFrame, num_ranges: int) -> list[range]:
    """Split the ``loaded_at`` span evenly into epoch-microsecond ranges, leaving the first and last open-ended."""
    min_ts, max_ts = df.selectExpr(
        "unix_micros(min(loaded_at))", "unix_micros(max(loaded_at))"
    ).first()
    boundaries = (
        []
        if min_ts is None
        else [
            min_ts + (max_ts - min_ts) * i // num_ranges for i in range(1, num_ranges)
        ]
    )
    return [
        range(start, stop) for start, stop in pairwise([-(2**63), *boundaries, 2**63])
    ]


def is_in_time_range(timestamp_col: str, time_range: range) -> Column:
    """Return a predicate for whether a timestamp column falls within an epoch-microsecond range."""
    return F.unix_micros(timestamp_col).between(time_range.start, time_range.stop - 1)
