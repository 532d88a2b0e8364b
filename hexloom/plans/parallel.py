"""Increase parallelism by running independent Spark jobs concurrently and repartitioning small inputs."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_JOBS_AT_ONCE = 6


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the jobs concurrently and return their results in order. A failure is raised after all jobs finish."""
    with ThreadPoolExecutor(_MAX_JOBS_AT_ONCE) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def repartition_across_cores(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Repartition ``df`` to use all cores if it has far fewer partitions than cores, as in a single-file batch."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *partition_keys)
        if df.rdd.getNumPartitions() * 4 <= num_cores
        else df
    )
