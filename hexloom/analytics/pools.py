"""Liquidity pool analytics: prices from reserve updates, and swap sizes relative to reserves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.analytics.standards import SWAP, SYNC
from hexloom.functions.time import utc_date
from hexloom.operators.decoding import build_argument_exprs
from hexloom.operators.events import (
    LOG_KEY,
    matches_signature_hash,
    decode_distinct_events,
    distinct_logs,
    is_event,
)
from hexloom.operators.ordering import last_non_null_before, with_running_values

_POOL_ADDRESS_EXPR = "address AS pool_address"


def compute_daily_prices(logs: DataFrame) -> DataFrame:
    """Compute OHLC prices (``reserve1 / reserve0``) per pool and UTC day, using chain order for open and close."""
    columns = [
        _POOL_ADDRESS_EXPR,
        f"{utc_date('block_timestamp')} AS block_date",
        "inp_reserve0",
        "inp_reserve1",
    ]
    return (
        decode_distinct_events(logs, SYNC, columns)
        .selectExpr(
            "*", "try_divide(double(inp_reserve1), double(inp_reserve0)) AS price"
        )
        .where("price > 0")
        .groupBy("pool_address", "block_date")
        .agg(
            F.expr("min_by(price, struct(block_number, log_index)) AS open_price"),
            F.expr("max(price) AS high_price"),
            F.expr("min(price) AS low_price"),
            F.expr("max_by(price, struct(block_number, log_index)) AS close_price"),
            F.expr("count(*) AS update_count"),
        )
    )


def _extract_syncs_and_swaps(logs: DataFrame) -> DataFrame:
    """Extract ``reserves`` from Sync events and ``amount0`` from Swap events in a single scan."""
    # Only the first of these filters can be pushed down to the scan.
    matching_logs = logs.where(
        f"{matches_signature_hash(SYNC)} OR {matches_signature_hash(SWAP)}"
    )
    well_formed = matching_logs.where(f"{is_event(SYNC)} OR {is_event(SWAP)}")
    reserve_fields = ", ".join(
        f"{expr} AS {name}" for name, expr in build_argument_exprs(SYNC).items()
    )
    reserves_expr = f"IF({matches_signature_hash(SYNC)}, struct(block_number, log_index, transaction_hash, {reserve_fields}), NULL)"
    amount_expr = f"IF({matches_signature_hash(SWAP)}, {build_argument_exprs(SWAP)['inp_amount0']}, NULL)"
    return distinct_logs(
        well_formed,
        [
            _POOL_ADDRESS_EXPR,
            "transaction_hash",
            f"{reserves_expr} AS reserves",
            f"{amount_expr} AS amount0",
        ],
    )


def join_swaps_with_reserves(logs: DataFrame) -> DataFrame:
    """As-of join each swap to the pool's latest reserve update from a different transaction.

    This is the ``previous`` update, unless it belongs to the swap's own transaction. In that case,
    use the last update before that transaction, which ``handover`` records at each transaction
    boundary.
    """
    timeline = with_running_values(
        _extract_syncs_and_swaps(logs),
        ["pool_address"],
        LOG_KEY,
        previous=last_non_null_before("reserves"),
    )
    txn_boundary_expr = "IF(reserves.transaction_hash != previous.transaction_hash, previous, NULL) AS handover"
    timeline = timeline.selectExpr("* EXCEPT (reserves)", txn_boundary_expr)
    timeline = with_running_values(
        timeline,
        ["pool_address"],
        LOG_KEY,
        handed_over=last_non_null_before("handover"),
    )

    prior_reserves_expr = "IF(previous.transaction_hash != transaction_hash, previous, handed_over) AS prior"
    return (
        timeline.where("amount0 IS NOT NULL")
        .selectExpr("*", prior_reserves_expr)
        .selectExpr(
            "pool_address",
            *LOG_KEY,
            "amount0",
            "string(prior.inp_reserve0) AS reserve0",
            "string(prior.inp_reserve1) AS reserve1",
            "try_divide(abs(double(amount0)), double(prior.inp_reserve0)) AS trade_share",
        )
    )
