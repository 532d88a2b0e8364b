"""Load raw tables, storing valid rows and quarantining invalid ones with the rejection reason."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from hexloom.operators.registry import parse_abis, deduplicate_registry
from hexloom.operators.validation import validate_calls, validate_logs
from hexloom.plans.parallel import run_concurrently
from hexloom.sources.stored import StoredTable
from hexloom.sources.workspace import checkpoint


class LoadResult(NamedTuple):
    """The accepted and quarantined rows of a load, read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame

    def all_rows(self) -> DataFrame:
        """Return the union of the accepted and quarantined rows."""
        return self.accepted.unionByName(self.quarantined)


def _split_and_write(df: DataFrame, is_accepted: str, folder: str) -> LoadResult:
    """Write the accepted and quarantine tables. Scanning twice is cheaper than materializing the chain data."""
    spark = df.sparkSession
    write_jobs = [
        lambda: StoredTable(spark, f"{folder}/accepted").overwrite(
            df.where(is_accepted)
        ),
        lambda: StoredTable(spark, f"{folder}/quarantine").overwrite(
            df.where(f"NOT ({is_accepted})")
        ),
    ]
    return LoadResult(*run_concurrently(spark, write_jobs))


def load_registry(registry: DataFrame, folder: str) -> LoadResult:
    """Store the valid registry pairs, and quarantine the rest with their ``reason``."""
    validated = parse_abis(deduplicate_registry(registry)).drop("entries")
    return _split_and_write(checkpoint(validated), "reason IS NULL", folder)


def load_logs(logs: DataFrame, folder: str) -> LoadResult:
    """Deduplicate logs, store the clean ones, and quarantine the rest with their ``status``."""
    return _split_and_write(validate_logs(logs), "status = 'clean'", folder)


def load_calls(transactions: DataFrame, traces: DataFrame, folder: str) -> LoadResult:
    """Store transactions and traces in a common schema, and quarantine those whose input is not hex."""
    return _split_and_write(
        validate_calls(transactions, traces), "status != 'bad_input'", folder
    )
