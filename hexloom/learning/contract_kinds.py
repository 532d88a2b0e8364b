"""Classify contracts by behaviour using registry labels, or cluster them without labels."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.functions.payloads import TOPIC_STRIDE
from hexloom.functions.text import first_topic, has_event_hash
from hexloom.learning.naive_bayes import classify
from hexloom.operators.calls import filter_function_calls, traces_to_calls
from hexloom.operators.selection import DEFAULT_MIN_LOGS, log_counts
from hexloom.sources.workspace import checkpoint, observe

# Hold out a quarter of the labelled contracts, based on the last hex digit of the address.
_IS_HELD_OUT = "right(contract_address, 1) IN ('0', '1', '2', '3')"

_MIN_PARTITIONS = 8
_PROFILES_PER_PARTITION = 100_000


def classify_contracts(
    logs: DataFrame,
    traces: DataFrame,
    standards: DataFrame,
    min_logs: int = DEFAULT_MIN_LOGS,
) -> DataFrame:
    """Predict the standard of every active contract from the events it emits and the calls it receives.

    ``data_split`` indicates whether a contract's ``standard`` was used for training (``train``), held
    out (``test``) or missing (``unlabelled``).
    """
    split_expr = f"CASE WHEN standard IS NULL THEN 'unlabelled' WHEN {_IS_HELD_OUT} THEN 'test' ELSE 'train' END"
    contracts = checkpoint(
        log_counts(logs)
        .where(f"log_count >= {min_logs:d}")
        .join(standards, "contract_address", "left")
        .selectExpr("contract_address", f"{split_expr} AS data_split", "standard")
        .selectExpr("*", "IF(data_split = 'train', standard, NULL) AS label")
    )
    # Fungible tokens and NFTs share the Transfer hash, so use the topic count to distinguish them.
    event_expr = (
        f"concat({first_topic('topics')}, '/', length(topics) DIV {TOPIC_STRIDE})"
    )
    events = logs.where(has_event_hash("topics")).selectExpr(
        "address AS contract_address", f"{event_expr} AS feature"
    )
    calls = filter_function_calls(traces_to_calls(traces)).select(
        "contract_address", "selector"
    )
    features = checkpoint(events.union(calls).distinct())
    predictions = classify(contracts, features, ["contract_address"], fallback="other")
    return predictions.selectExpr(
        "contract_address", "data_split", "standard", "prediction AS predicted_standard"
    )


def build_usage_profiles(
    traces: DataFrame, selector_count: int = 16, min_calls: int = 5
) -> DataFrame:
    """Build a usage ``profile`` for each contract with at least ``min_calls`` calls.

    A profile holds the contract's share of calls to each top selector, and to all others combined.
    """
    counts = checkpoint(
        filter_function_calls(traces_to_calls(traces))
        .groupBy("contract_address", "selector")
        .count()
    )
    totals = counts.groupBy("selector").agg(F.sum("count").alias("total"))
    top_selectors = [
        row.selector
        for row in totals.orderBy(F.desc("total"), "selector").take(selector_count)
    ]
    ranks = [*range(1, selector_count + 1), 0]
    shares = ", ".join(
        f"sum(IF(place = {rank}, count, 0)) / sum(count)" for rank in ranks
    )
    return (
        counts.withColumn(
            "place",
            F.array_position(
                F.lit(top_selectors).cast("array<string>"), F.col("selector")
            ),
        )
        .groupBy("contract_address")
        .agg(F.expr("sum(count) AS call_count"), F.expr(f"array({shares}) AS profile"))
        .where(f"call_count >= {min_calls:d}")
    )


def cluster_profiles(contracts: DataFrame, cluster_count: int = 8) -> DataFrame:
    """Add a k-means ``cluster_id`` and the ``squared_distance`` to the cluster centroid."""
    contracts, observation = observe(
        contracts, contracts="count(*)", dimensions="max(size(profile))"
    )
    contracts = checkpoint(contracts)
    if not observation.get["contracts"]:
        return contracts.selectExpr("*", "0L AS cluster_id", "0D AS squared_distance")

    # K-means initialization samples by partition and row position, so make both deterministic.
    partition_count = max(
        observation.get["contracts"] // _PROFILES_PER_PARTITION, _MIN_PARTITIONS
    )
    points = (
        contracts.repartition(partition_count, "contract_address")
        .sortWithinPartitions("contract_address")
        .withColumn("features", array_to_vector("profile"))
    )
    # The default solver fails if there are fewer distinct profiles than clusters.
    model = KMeans(k=cluster_count, seed=0, solver="row").fit(points)
    assignments = model.transform(points).selectExpr(
        *contracts.columns, "bigint(prediction) AS cluster_id"
    )

    # Sum as decimals so the result is independent of row order.
    dimensions = range(observation.get["dimensions"])
    means = [
        f"double(sum(CAST(profile[{i}] AS DECIMAL(20, 15)))) / count(*)"
        for i in dimensions
    ]
    centroids = assignments.groupBy("cluster_id").agg(
        F.expr(f"array({', '.join(means)}) AS centre")
    )
    distance_expr = "aggregate(zip_with(profile, centre, (a, b) -> pow(a - b, 2)), 0D, (total, term) -> total + term)"
    # Broadcast the centroids, since there is only one row per cluster.
    return assignments.join(F.broadcast(centroids), "cluster_id").selectExpr(
        *assignments.columns, f"{distance_expr} AS squared_distance"
    )
