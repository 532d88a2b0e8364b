"""Build a Spark session tuned for these jobs. Results do not depend on these settings."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hex strings and ABIs compress 10x in a shuffle, so even small partitions are expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A micro-batch generates more classes than the default cache size of 100, which would force full recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the ``spark-submit`` setting is used."""
    builder = SparkSession.builder.appName("hexloom").config(
        map=DEFAULT_SPARK_CONF | (conf_overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
