"""Token and NFT analytics: transfers, exact balances, allowances and ownership."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.analytics.standards import (
    APPROVAL,
    COLLECTIBLE_TRANSFER,
    TRANSFER,
    TRANSFER_CALL,
    ZERO_ADDRESS,
)
from hexloom.functions.time import utc_date
from hexloom.functions.wide_integers import limb_names, limbs_to_decimal_text, to_limbs
from hexloom.operators.calls import TRANSACTION_KEY, call_table
from hexloom.operators.events import decode_distinct_events
from hexloom.operators.ordering import (
    next_value,
    running_sum,
    top_per_key,
    with_running_values,
)
from hexloom.sources.workspace import checkpoint, materialize_to_parquet

HOLDING_KEY = ["token", "holder"]

UNLIMITED_ALLOWANCE = 2**256 - 1

_AMOUNT_LIMBS = limb_names("amount")
_BALANCE_LIMBS = limb_names("balance")


def transfers(logs: DataFrame, *log_columns: str) -> DataFrame:
    """Return deduplicated, well-formed token transfers from all contracts, with the given log columns."""
    decoded_columns = [
        "inp_from AS sender",
        "inp_to AS recipient",
        "inp_value AS amount",
    ]
    return decode_distinct_events(
        logs, TRANSFER, ["address AS token", *log_columns, *decoded_columns]
    )


def to_balance_deltas(token_transfers: DataFrame) -> DataFrame:
    """Split each transfer into a recipient credit and a sender debit, using the holdings schema."""
    entries = token_transfers.selectExpr("*", *to_limbs("amount", "amount")).selectExpr(
        "*", "stack(2, recipient, true, sender, false) AS (holder, is_gain)"
    )
    return entries.where(f"holder != '{ZERO_ADDRESS}'").selectExpr(
        *HOLDING_KEY,
        *(
            f"IF(is_gain, {amount}, 0 - {amount}) AS {balance}"
            for amount, balance in zip(_AMOUNT_LIMBS, _BALANCE_LIMBS)
        ),
        "bigint(is_gain) AS transfers_in",
        "bigint(NOT is_gain) AS transfers_out",
        "block_number AS last_block",
    )


def _sums(*columns: str) -> list[Column]:
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def aggregate_holdings(holdings: DataFrame) -> DataFrame:
    """Aggregate balance deltas or previously aggregated holdings to one row per token and holder."""
    return holdings.groupBy(*HOLDING_KEY).agg(
        *_sums(*_BALANCE_LIMBS, "transfers_in", "transfers_out"),
        F.expr("max(last_block) AS last_block"),
    )


def format_balances(holdings: DataFrame) -> DataFrame:
    """Return holdings with the balance formatted as an exact decimal string."""
    balance_expr = f"{limbs_to_decimal_text('balance')} AS balance"
    return holdings.selectExpr(
        *HOLDING_KEY, balance_expr, "transfers_in", "transfers_out", "last_block"
    )


def compute_balances(token_transfers: DataFrame) -> DataFrame:
    """Compute each holder's net balance, which can be negative because history may start mid-chain."""
    return format_balances(aggregate_holdings(to_balance_deltas(token_transfers)))


def compute_balance_history(token_transfers: DataFrame) -> DataFrame:
    """Compute each holder's balance after every block that involves them, valid until ``next_block``."""
    block_deltas = (
        to_balance_deltas(token_transfers)
        .groupBy(*HOLDING_KEY, F.expr("last_block AS block_number"))
        .agg(*_sums(*_BALANCE_LIMBS))
    )
    totals = {
        total: running_sum(delta)
        for total, delta in zip(limb_names("total"), _BALANCE_LIMBS)
    }
    history = with_running_values(
        block_deltas,
        HOLDING_KEY,
        ["block_number"],
        next_block=next_value("block_number"),
        **totals,
    )
    return history.selectExpr(
        *HOLDING_KEY,
        "block_number",
        f"{limbs_to_decimal_text('balance')} AS net_change",
        f"{limbs_to_decimal_text('total')} AS balance",
        "next_block",
    )


def get_top_holders(token_transfers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each token's largest holders, with their share of the sum of its positive balances."""
    holdings = aggregate_holdings(to_balance_deltas(token_transfers)).selectExpr(
        "*", f"{limbs_to_decimal_text('balance')} AS balance"
    )
    # String comparison is safe: balances start with "-", "0" or a higher digit, and have no leading zeros.
    positive_holdings = materialize_to_parquet(holdings.where("balance >= '1'"))
    top_holders = top_per_key(
        positive_holdings,
        ["token"],
        "length(balance) DESC, balance DESC, holder",
        top_n,
        "holder_rank",
    )
    supplies = (
        positive_holdings.groupBy("token")
        .agg(*_sums(*_BALANCE_LIMBS))
        .selectExpr("token", f"double({limbs_to_decimal_text('balance')}) AS supply")
    )
    return top_holders.join(supplies, "token").selectExpr(
        "token",
        "holder_rank",
        "holder",
        "balance",
        "double(balance) / supply AS holder_share",
    )


def compute_daily_activity(logs: DataFrame) -> DataFrame:
    """Compute transfers, active wallets, volume, mints, burns and cumulative net supply per token and UTC day."""
    group_keys = ["token", "block_date"]
    dated_transfers = materialize_to_parquet(
        transfers(logs, f"{utc_date('block_timestamp')} AS block_date")
    )
    metric_filters = {
        "volume": "true",
        "minted": f"sender = '{ZERO_ADDRESS}'",
        "burned": f"recipient = '{ZERO_ADDRESS}'",
    }
    sum_exprs = [
        F.expr(f"coalesce(sum({amount}) FILTER (WHERE {condition}), 0) AS {limb}")
        for metric, condition in metric_filters.items()
        for amount, limb in zip(_AMOUNT_LIMBS, limb_names(metric))
    ]
    daily_totals = (
        dated_transfers.selectExpr("*", *to_limbs("amount", "amount"))
        .groupBy(*group_keys)
        .agg(F.expr("count(*) AS transfer_count"), *sum_exprs)
    )
    wallet_counts = (
        dated_transfers.selectExpr(
            *group_keys, "explode(array(sender, recipient)) AS wallet"
        )
        .groupBy(*group_keys)
        .agg(
            F.expr(
                f"count(DISTINCT nullif(wallet, '{ZERO_ADDRESS}')) AS active_wallets"
            )
        )
    )
    # Each token has only one row per day here, so a plain window is safe from skew.
    supply_exprs = [
        f"sum({minted} - {burned}) OVER (PARTITION BY token ORDER BY block_date) AS {limb}"
        for minted, burned, limb in zip(
            *map(limb_names, ["minted", "burned", "net_supply"])
        )
    ]
    amount_exprs = [
        f"{limbs_to_decimal_text(name)} AS {name}"
        for name in [*metric_filters, "net_supply"]
    ]
    return (
        daily_totals.join(wallet_counts, group_keys)
        .selectExpr("*", *supply_exprs)
        .selectExpr(*group_keys, "transfer_count", "active_wallets", *amount_exprs)
    )


def _get_latest_per_key(
    events: DataFrame, group_keys: list[str], value_column: str
) -> DataFrame:
    """Return each key's most recent log and value as ``latest``, and its event count as ``events``."""
    return events.groupBy(*group_keys).agg(
        F.expr(f"max(struct(block_number, log_index, {value_column})) AS latest"),
        F.expr("count(*) AS events"),
    )


def get_active_allowances(logs: DataFrame) -> DataFrame:
    """Return the latest approval per token, owner and spender, excluding zero allowances."""
    group_keys = ["token", "owner_address", "spender"]
    columns = [
        "address AS token",
        "inp_owner AS owner_address",
        "inp_spender AS spender",
        "inp_value",
    ]
    latest = _get_latest_per_key(
        decode_distinct_events(logs, APPROVAL, columns), group_keys, "inp_value"
    )
    return latest.where("latest.inp_value != '0'").selectExpr(
        *group_keys,
        "latest.inp_value AS allowance",
        f"latest.inp_value = '{UNLIMITED_ALLOWANCE}' AS is_unlimited",
        "latest.block_number",
        "events AS approval_count",
    )


def get_current_owners(logs: DataFrame) -> DataFrame:
    """Return the latest recipient of each NFT that has not been burned."""
    group_keys = ["contract_address", "token_id"]
    columns = ["address AS contract_address", "inp_tokenId AS token_id", "inp_to"]
    latest = _get_latest_per_key(
        decode_distinct_events(logs, COLLECTIBLE_TRANSFER, columns),
        group_keys,
        "inp_to",
    )
    return latest.where(f"latest.inp_to != '{ZERO_ADDRESS}'").selectExpr(
        *group_keys,
        "latest.inp_to AS owner_address",
        "latest.block_number AS since_block",
        "events AS transfer_count",
    )


def reconcile_transfers(calls: DataFrame, logs: DataFrame) -> DataFrame:
    """Reconcile each successful ``transfer`` call against the events of its transaction.

    The ``verdict`` is ``matched``, ``other_amount`` (e.g. a fee-on-transfer token) or ``no_event``.
    Events are aggregated before they are joined to the calls, to avoid join fan-out.
    """
    join_keys = ["contract_address", "txn_hash", "recipient"]
    transfer_calls = (
        call_table(calls, TRANSFER_CALL)
        .where("success AND inp_to IS NOT NULL")
        .selectExpr(
            "contract_address",
            *TRANSACTION_KEY,
            "inp_to AS recipient",
            "inp_value AS amount",
        )
    )
    columns = [
        "address AS contract_address",
        "transaction_hash AS txn_hash",
        "inp_to AS recipient",
        "inp_value AS amount",
    ]
    events = decode_distinct_events(logs, TRANSFER, columns)
    counts_by_amount = checkpoint(
        events.groupBy(*join_keys, "amount").agg(F.expr("count(*) AS exact"))
    )
    counts_by_recipient = counts_by_amount.groupBy(*join_keys).agg(
        F.expr("sum(exact) AS events")
    )
    return (
        transfer_calls.join(counts_by_amount, [*join_keys, "amount"], "left")
        .join(counts_by_recipient, join_keys, "left")
        .selectExpr(
            *transfer_calls.columns,
            "coalesce(events, 0) AS event_count",
            "CASE WHEN exact > 0 THEN 'matched' WHEN events > 0 THEN 'other_amount' ELSE 'no_event' END AS verdict",
        )
    )
