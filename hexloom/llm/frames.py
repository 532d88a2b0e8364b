"""DataFrame helpers shared by the corpus operators."""

import sys
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.operators.lookup import Lookup, size_in_bytes
from hexloom.sources.workspace import observe, materialize_to_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def content_hash(content: Column) -> Column:
    """Return the first 128 bits of the SHA-256 digest of a string or binary column."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting any with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_lookup_value(
    df: DataFrame, join_key: Column, lookup: Lookup, output_col: str
) -> DataFrame:
    """Left join a lookup table on its unique ``key`` and add its ``value`` as ``output_col``, or null if unmatched."""
    keyed_df = df.select(F.struct("*").alias("row"), join_key.alias("key"))
    return lookup.join(keyed_df, ["key"], "left").select(
        "row.*", F.col("value").alias(output_col)
    )


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join to a materialized table that grows with the corpus, salting the fact table's hot keys across tasks."""
    return Lookup(lookup_df, size=sys.maxsize).join(fact_df, [join_key], how)


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows with the lowest key hashes. The key defaults to all columns.

    A plain top-k would send ``max_rows`` rows from every partition. To avoid that, an approximate
    distinct count of the keys is used to prefilter the input to about twice the sample size.
    """
    key_hash = F.xxhash64(*(key_cols or df.columns))
    n_keys = df.select(F.approx_count_distinct(key_hash)).first()[0]
    max_hash = min((2 * max_rows + 100) * 2**64 // max(n_keys, 1) - 2**63, 2**63 - 1)
    return (
        df.where(key_hash <= max_hash)
        .distinct()
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter for use in tasks that calls ``factory(*args)`` once per Python worker and caches the result."""
    cache = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "built" not in cache.value:
            cache.value["built"] = factory(*cache.value["arguments"])
        return cache.value["built"]

    return get_or_create


def materialize(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage and clean up its upstream shuffle files.

    Spark would otherwise keep them until the next garbage collection, so a multi-step job would
    accumulate several copies of the corpus on the executors' disks.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_to_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_with_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count the rows that satisfy ``condition`` in the same pass."""
    df, observation = observe(df, matches=f"count_if({condition})")
    return materialize(df), observation.get["matches"]


def materialize_lookup(df: DataFrame) -> Lookup:
    """Materialize the DataFrame as a lookup table. Joins broadcast it if it is small and salt hot keys otherwise."""
    df, observation = observe(df, size=size_in_bytes(df.columns))
    return Lookup(materialize(df), observation.get["size"]).as_peer(expects_skew=True)
