"""Read, load and reconcile the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.analytics.transactions import find_inconsistencies
from hexloom.operators.calls import CALL_METADATA_COLUMNS, SUCCESS_EXPR, reconcile_calls
from hexloom.operators.events import EVENT_METADATA_COLUMNS
from hexloom.plans.loading import load_calls, load_logs
from hexloom.queries.common import DataFolder
from hexloom.sources.workspace import new_scratch_path


def scan_contract_abis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ABI registry with its declared schema."""
    return DataFolder(spark, data_dir).registry


def scan_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw logs with their declared schema."""
    return DataFolder(spark, data_dir).logs


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transactions with their declared schema."""
    return DataFolder(spark, data_dir).transactions


def scan_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw traces with their declared schema."""
    return DataFolder(spark, data_dir).traces


def load_chain_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store valid logs, quarantine the rest, and return one row per distinct log."""
    load_result = load_logs(
        DataFolder(spark, data_dir).logs, new_scratch_path(spark, "logs")
    )
    return load_result.all_rows().selectExpr(
        "block_number",
        "log_index",
        "address",
        "transaction_hash",
        "status",
        "topic_count",
        "data_bytes",
        "copies",
    )


def load_chain_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store transactions and traces with a common schema, and count them by origin, block and status."""
    data = DataFolder(spark, data_dir)
    load_result = load_calls(
        data.transactions, data.traces, new_scratch_path(spark, "calls")
    )
    return (
        load_result.all_rows()
        .groupBy("origin", F.expr("txn_block_number AS block_number"), "status")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(error) AS failed_rows"),
            F.expr("count(DISTINCT contract_address) AS target_count"),
        )
    )


def event_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every log to the four leading metadata columns of an event view."""
    return DataFolder(spark, data_dir).logs.selectExpr(*EVENT_METADATA_COLUMNS)


def align_call_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions and traces with a common schema, including duplicates."""
    return DataFolder(spark, data_dir).calls


def call_success_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every call to the five leading metadata columns of a function view. Success requires a null error."""
    return DataFolder(spark, data_dir).calls.selectExpr(*CALL_METADATA_COLUMNS)


def union_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and deduplicate both call sources, so a transaction and its successful trace yield one row."""
    return DataFolder(spark, data_dir).calls.distinct().selectExpr("*", SUCCESS_EXPR)


def one_call_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate calls by contract, function and transaction, and report what deduplication discards."""
    return reconcile_calls(DataFolder(spark, data_dir).calls)


def chain_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that are inconsistent across the log, trace and transaction tables."""
    return find_inconsistencies(DataFolder(spark, data_dir).chain)
