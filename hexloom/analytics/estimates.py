"""Aggregations that need only a small, mergeable state per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.analytics.standards import TRANSFER
from hexloom.functions.time import utc_date
from hexloom.operators.calls import filter_function_calls, traces_to_calls
from hexloom.operators.events import decode_distinct_events

# 2^14 registers give a standard error under 1%; low-cardinality estimates are nearly exact.
_HLL_LG_CONFIG_K = 14

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2000


def estimate_distinct_transactions(logs: DataFrame, traces: DataFrame) -> DataFrame:
    """Estimate distinct transactions per contract, for each UTC day and overall (``period`` = ``all``).

    The overall estimate merges the daily HyperLogLog sketches, so the input is scanned only once.
    """
    common_columns = ["transaction_hash", f"{utc_date('block_timestamp')} AS day"]
    daily_sketches = (
        logs.selectExpr("address AS contract_address", *common_columns)
        .union(traces.selectExpr("to_address", *common_columns))
        .where("contract_address IS NOT NULL AND transaction_hash IS NOT NULL")
        .groupBy("contract_address", "day")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(
                f"hll_sketch_agg(xxhash64(transaction_hash), {_HLL_LG_CONFIG_K}) AS sketch"
            ),
        )
    )
    return (
        daily_sketches.selectExpr("*", "explode(array(string(day), 'all')) AS period")
        .groupBy("contract_address", "period")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_transactions"),
        )
    )


def estimate_transfer_quantiles(logs: DataFrame) -> DataFrame:
    """Return the transfer count and approximate p50, p90 and p99 transfer amounts for each token."""
    amounts = decode_distinct_events(
        logs, TRANSFER, ["address AS token", "double(inp_value) AS amount"]
    )
    token_stats = amounts.groupBy("token").agg(
        F.expr("count(*) AS transfer_count"),
        F.expr(
            f"percentile_approx(amount, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS p"
        ),
    )
    return token_stats.selectExpr(
        "token", "transfer_count", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )


def find_frequent_selectors(traces: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the contract functions that account for at least ``min_share`` of all traced calls.

    Map-side aggregation shuffles one row per function and outperforms Spark's frequent-items sketch,
    which would need a second pass to get the counts. As a result, the counts are exact.
    """
    counts = (
        filter_function_calls(traces_to_calls(traces))
        .groupBy("contract_address", "selector")
        .agg(F.expr("count(*) AS approx_calls"))
    )
    total = counts.select(F.sum("approx_calls")).scalar()
    return counts.withColumn("total_calls", total).where(
        f"approx_calls >= {min_share} * total_calls"
    )
