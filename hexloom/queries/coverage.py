"""Queries that measure and extend decoding coverage, and analyse decoded calls."""

from pyspark.sql import DataFrame, SparkSession

from hexloom.analytics import gaps, nested_calls, proxies, transactions
from hexloom.queries.common import DataFolder


def decoding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decoded logs per emitting contract, and break down undecoded logs by reason."""
    data = DataFolder(spark, data_dir)
    return gaps.compute_decoding_coverage(data.logs, data.registry, data.manifest)


def unknown_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank observed signature hashes that match no valid ABI, to show which ABIs to fetch next."""
    data = DataFolder(spark, data_dir)
    return gaps.find_unknown_hashes(data.logs, data.traces, data.catalog)


def decode_unregistered_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode logs from contracts without a valid ABI, using the most commonly declared matching event."""
    data = DataFolder(spark, data_dir)
    return gaps.decode_with_fallback_events(data.logs, data.parsed)


def decode_unregistered_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode calls to contracts without a valid ABI, using the most commonly declared matching function."""
    data = DataFolder(spark, data_dir)
    return gaps.decode_with_fallback_functions(data.calls, data.parsed)


def decode_batched_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the calls nested in multicalls, which function views expose only as raw bytes."""
    data = DataFolder(spark, data_dir)
    return nested_calls.decode_multicalls(data.transactions, data.registry)


def suggest_abis(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each contract without a valid ABI, suggest the smallest registered interface that covers its activity."""
    data = DataFolder(spark, data_dir)
    return gaps.suggest_fallback_abis(data.logs, data.traces, data.parsed)


def decode_proxy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each proxy's logs using the ABI of the implementation active when they were emitted."""
    data = DataFolder(spark, data_dir)
    return proxies.proxy_events(data.logs, data.registry)


def decode_proxy_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode calls to each proxy using the ABI of the implementation active at the start of their block."""
    data = DataFolder(spark, data_dir)
    return proxies.proxy_calls(data.calls, data.logs, data.registry)


def resolve_proxy_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve proxy chains to the final implementation contract, whose ABI applies."""
    data = DataFolder(spark, data_dir)
    return proxies.resolve_proxies(data.logs, data.registry)


def function_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate and most common error of each published function."""
    data = DataFolder(spark, data_dir)
    return transactions.compute_failure_rates(data.calls, data.manifest)


def transaction_event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a readable summary of each transaction: its function, success status and ordered events."""
    data = DataFolder(spark, data_dir)
    return transactions.describe_transactions(data.chain, data.manifest)
