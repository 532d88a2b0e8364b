"""Select the contracts to decode."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.operators.lookup import Lookup
from hexloom.operators.ordering import number_rows
from hexloom.operators.registry import deduplicate_registry
from hexloom.sources.workspace import checkpoint

DEFAULT_MIN_LOGS = 5

# Limits up to this value run as a single-task top-k; larger limits use distributed row numbering.
_MAX_TOP_K = 10_000


@dataclass(frozen=True)
class Selection:
    """Criteria that select contracts with at least ``min_logs`` logs, capped at ``limit`` pairs if positive.

    ``addresses`` is a list, or a DataFrame with a ``contract_address`` column. If it is non-empty,
    exactly those contracts are selected, and ``min_logs`` and ``limit`` are ignored.
    """

    min_logs: int = DEFAULT_MIN_LOGS
    limit: int = 0
    addresses: Sequence[str] | DataFrame = ()


def log_counts(logs: DataFrame) -> DataFrame:
    """Count the log rows per emitting contract."""
    return logs.groupBy(F.expr("address AS contract_address")).agg(
        F.expr("count(*) AS log_count")
    )


def filter_active_pairs(
    registry: DataFrame, counts: DataFrame, min_logs: int = DEFAULT_MIN_LOGS
) -> DataFrame:
    """Return pairs with at least ``min_logs`` logs, with their ``log_count``. Pairs with no logs never qualify."""
    active = Lookup.of(counts.where(f"log_count >= {min_logs:d}"))
    return active.join(
        deduplicate_registry(registry),
        ["contract_address"],
        skew_by=registry.select("contract_address"),
    )


def filter_by_addresses(
    df: DataFrame, addresses: Sequence[str] | DataFrame
) -> DataFrame:
    """Keep rows whose ``contract_address`` is in ``addresses``, using an exact, case-sensitive match."""
    if isinstance(addresses, DataFrame):
        return Lookup.of(addresses.select("contract_address").distinct()).join(
            df, ["contract_address"], "left_semi"
        )
    return df.where(F.col("contract_address").isin(list(addresses)))


def limit_pairs(pairs: DataFrame, limit: int) -> DataFrame:
    """Number the pairs by address and ABI text, and keep the first ``limit`` if it is positive.

    The fixed sort order makes trial runs reproducible.
    """
    order = ["contract_address", "abi"]
    if 0 < limit <= _MAX_TOP_K:
        row_number_expr = (
            f"bigint(row_number() OVER (ORDER BY {', '.join(order)})) AS row_position"
        )
        return pairs.orderBy(*order).limit(limit).selectExpr("*", row_number_expr)
    numbered_df = number_rows(pairs, order, "row_position")
    return numbered_df.where(f"row_position <= {limit:d}") if limit > 0 else numbered_df


def select_pairs(
    registry: DataFrame, counts: DataFrame, selection: Selection
) -> DataFrame:
    """Apply a selection to the registry, using pre-aggregated log counts per contract.

    This avoids joining ABIs to logs, and filters out the ABIs of unselected contracts before deduplication.
    """
    addresses = selection.addresses
    has_addresses = (
        not addresses.isEmpty() if isinstance(addresses, DataFrame) else bool(addresses)
    )
    if has_addresses:
        return deduplicate_registry(filter_by_addresses(registry, addresses))
    active_df = deduplicate_registry(
        filter_by_addresses(
            registry, counts.where(f"log_count >= {selection.min_logs:d}")
        )
    )
    if selection.limit <= 0:
        return active_df
    # Checkpoint, or later projections would turn the top-k into a full sort that samples whole ABIs on the driver.
    return checkpoint(limit_pairs(active_df, selection.limit)).drop("row_position")


def select_contracts(
    registry: DataFrame, logs: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Return the contract-ABI pairs of a raw registry that match the selection."""
    return select_pairs(registry, log_counts(logs), selection)
