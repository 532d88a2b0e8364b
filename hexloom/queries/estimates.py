"""Queries based on approximate aggregations (sketches) and machine learning models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.analytics import estimates, signatures
from hexloom.learning.argument_types import (
    decode_with_inferred_definitions,
    infer_definitions,
)
from hexloom.learning.call_failure import FailureModel, label_transactions
from hexloom.learning.contract_kinds import (
    classify_contracts,
    cluster_profiles,
    build_usage_profiles,
)
from hexloom.queries.common import CUTOFF, DataFolder
from hexloom.sources.workspace import checkpoint


def approx_contract_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct transaction count for each contract, per day and overall."""
    data = DataFolder(spark, data_dir)
    return estimates.estimate_distinct_transactions(data.logs, data.traces)


def approx_transfer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of transfer amounts for each token."""
    return estimates.estimate_transfer_quantiles(DataFolder(spark, data_dir).logs)


def approx_heavy_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: contract functions that account for a large share of all traced calls."""
    return estimates.find_frequent_selectors(DataFolder(spark, data_dir).traces)


def predict_call_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on transactions before the cutoff, and predict the failure probability of the rest."""
    data = DataFolder(spark, data_dir)
    examples = checkpoint(label_transactions(data.transactions, data.traces))
    is_before_cutoff = F.col("block_timestamp") < CUTOFF
    model = FailureModel.fit(examples.where(is_before_cutoff))
    return model.predict(examples.where(~is_before_cutoff)).select(
        "txn_hash", "failed", "failure_probability"
    )


def classify_unregistered_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the activity of registered contracts, and predict each active contract's standard."""
    data = DataFolder(spark, data_dir)
    standards = signatures.detect_standards(data.parsed)
    return classify_contracts(data.logs, data.traces, standards)


def cluster_contracts_by_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contracts by the distribution of function calls they receive."""
    return cluster_profiles(
        build_usage_profiles(DataFolder(spark, data_dir).traces)
    ).drop("profile")


def infer_argument_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer argument types for every observed signature hash that no ABI declares."""
    data = DataFolder(spark, data_dir)
    return infer_definitions(data.logs, data.traces, data.catalog).selectExpr(
        "kind",
        "sig_hash",
        "bigint(indexed_count) AS indexed_count",
        "payload_count",
        "array_join(inputs.type, ',') AS guessed_types",
        "to_json(inputs) AS inputs_json",
    )


def decode_unknown_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode logs and traced calls that match no ABI, using inferred argument types."""
    data = DataFolder(spark, data_dir)
    return decode_with_inferred_definitions(
        data.logs, data.traces, infer_definitions(data.logs, data.traces, data.catalog)
    )
