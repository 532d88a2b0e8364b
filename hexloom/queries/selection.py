"""Select contracts from the registry."""

from pyspark.sql import DataFrame, SparkSession

from hexloom.operators.lookup import Lookup
from hexloom.operators.registry import PAIR_KEY, deduplicate_registry
from hexloom.operators.selection import (
    filter_active_pairs,
    limit_pairs,
    log_counts,
    filter_by_addresses,
)
from hexloom.queries.common import DataFolder


def _active(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return filter_active_pairs(data.registry, log_counts(data.logs))


def distinct_contract_abis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated registry. An address with two different ABIs keeps both."""
    return DataFolder(spark, data_dir).pairs.select("contract_address", "abi")


def filter_contract_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract-ABI pairs for the requested addresses, or all pairs if none are requested."""
    data = DataFolder(spark, data_dir)
    filtered = (
        data.registry
        if data.requested.isEmpty()
        else filter_by_addresses(data.registry, data.requested)
    )
    return deduplicate_registry(filtered).select(*PAIR_KEY)


def join_logs_to_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the logs of registered contracts to each contract's ABI count.

    Joining to individual ABIs would fan out a high-volume contract's logs by its number of ABI versions.
    """
    data = DataFolder(spark, data_dir)
    abi_counts = (
        data.pairs.groupBy("contract_address").count().toDF("address", "abi_count")
    )
    logs = Lookup.of(abi_counts).join(data.logs, ["address"])
    return logs.selectExpr(
        "address AS contract_address", "abi_count", "block_number", "log_index"
    )


def select_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address and ABI text of every contract-ABI pair selected by the default options."""
    return DataFolder(spark, data_dir).selected.select("contract_address", "abi")


def select_active_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract-ABI pairs whose contract has at least five logs, with the log count."""
    return _active(spark, data_dir).select(*PAIR_KEY, "log_count")


def select_limited_contracts(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the first ``limit`` active pairs in deterministic order for a trial run, or all if ``limit <= 0``."""
    return limit_pairs(_active(spark, data_dir), limit).select(
        "row_position", *PAIR_KEY, "log_count"
    )
