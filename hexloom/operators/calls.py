"""Decode contract calls from raw transactions and traces.

A transaction row records the requested call, but only its traces show whether it failed. Traces also
contain internal calls between contracts, so both sources are read and reconciled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.functions.text import has_selector, selector
from hexloom.operators.decoding import decode_json_arguments, decode_typed_arguments
from hexloom.operators.definition import FUNCTION, Definition
from hexloom.operators.lookup import HOT_KEY_SETTING, Lookup, get_setting
from hexloom.operators.ordering import first_per_key
from hexloom.operators.routing import ROUTE_KEY, join_routes

TRANSACTION_KEY = ["txn_hash", "txn_block_number", "txn_index"]

# An empty error string still counts as a failure.
SUCCESS_EXPR = "error IS NULL AS success"

CALL_ORDER = ["txn_block_number", "txn_index", "txn_hash"]
CALL_METADATA_COLUMNS = [
    "contract_address",
    "txn_block_number",
    "txn_hash",
    "txn_index",
    SUCCESS_EXPR,
]

# Projections from each source to the common call schema. Transactions carry no error information.
_POSITION_COLUMNS = [
    "block_number AS txn_block_number",
    "transaction_index AS txn_index",
]
_CONTRACT_ADDRESS_EXPR = "to_address AS contract_address"
TRANSACTION_CALL_COLUMNS = [
    _CONTRACT_ADDRESS_EXPR,
    "hash AS txn_hash",
    *_POSITION_COLUMNS,
    "string(NULL) AS error",
    "input",
]
TRACE_CALL_COLUMNS = [
    _CONTRACT_ADDRESS_EXPR,
    "transaction_hash AS txn_hash",
    *_POSITION_COLUMNS,
    "error",
    "input",
]


def transactions_to_calls(transactions: DataFrame) -> DataFrame:
    """Project transactions to the common call schema."""
    return transactions.selectExpr(*TRANSACTION_CALL_COLUMNS)


def traces_to_calls(traces: DataFrame) -> DataFrame:
    """Project traces to the common call schema."""
    return traces.selectExpr(*TRACE_CALL_COLUMNS)


def union_calls(transactions: DataFrame, traces: DataFrame) -> DataFrame:
    """Union transactions and traces as calls, keeping duplicates."""
    return transactions_to_calls(transactions).unionByName(traces_to_calls(traces))


def filter_function_calls(calls: DataFrame) -> DataFrame:
    """Keep calls that have a contract address and a function selector, and add the ``selector`` column."""
    function_calls = calls.where(
        f"contract_address IS NOT NULL AND {has_selector('input')}"
    )
    return function_calls.selectExpr("*", f"{selector('input')} AS selector")


def filter_matching_calls(
    calls: DataFrame, definition: Definition, address: str | None = None
) -> DataFrame:
    """Filter calls by function and, optionally, contract address. Both predicates are pushed down to the scans."""
    contract = F.col("contract_address")
    calls = calls.where(F.col("input").startswith(definition.sig_hash))
    return calls.where(contract.isNotNull() if address is None else contract == address)


def deduplicate_calls(
    calls: DataFrame, function_key: Sequence[str], prefer_success: bool = False
) -> DataFrame:
    """Keep one call per function and transaction, breaking ties by the lowest input.

    Failed calls take precedence by default. Every transaction row has a null error, so with
    ``prefer_success`` no direct call is ever reported as failed.
    """
    order_by = f"error NULLS {'FIRST' if prefer_success else 'LAST'}, input"
    return first_per_key(calls, [*TRANSACTION_KEY, *function_key], order_by)


def _reconcile_per_function(calls: DataFrame) -> DataFrame:
    group_key = [*TRANSACTION_KEY, "contract_address", "selector"]
    per_input = calls.groupBy(*group_key, "input").agg(
        F.expr("min(error) AS error"), F.expr("bool_or(error IS NULL) AS any_success")
    )
    per_function = per_input.groupBy(*group_key).agg(
        F.expr(f"min(struct({SUCCESS_EXPR}, error, input)) AS kept"),
        F.expr("bool_or(any_success) AS any_success"),
        F.expr("count(*) AS distinct_inputs"),
    )
    call_fields = ["kept.error", "kept.input", "kept.success"]
    return per_function.selectExpr(
        "contract_address",
        "selector",
        *TRANSACTION_KEY,
        *call_fields,
        "any_success",
        "distinct_inputs",
    )


def reconcile_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate as ``deduplicate_calls`` does, adding the aggregates ``any_success`` and ``distinct_inputs``.

    Calls are shuffled once, by transaction. Blocks with more than ``spark.hexloom.hotKeyRows`` calls could skew
    that shuffle, so their calls are partially aggregated before each of two shuffles, the first keyed by input too.
    """
    # Wrap the block number in a struct to make the join null-safe.
    block_expr = "struct(txn_block_number) AS block"
    function_calls = filter_function_calls(calls).selectExpr("*", block_expr)
    block_counts = calls.groupBy("txn_block_number").count()
    hot_blocks = Lookup.of(
        block_counts.where(f"count > {get_setting(calls, HOT_KEY_SETTING)}").selectExpr(
            block_expr
        )
    )
    if not hot_blocks.size:
        return _reconcile_per_function(function_calls.repartition(*TRANSACTION_KEY))
    non_skewed = _reconcile_per_function(
        hot_blocks.join(function_calls, ["block"], "left_anti").repartition(
            *TRANSACTION_KEY
        )
    )
    return non_skewed.unionByName(
        _reconcile_per_function(hot_blocks.join(function_calls, ["block"], "left_semi"))
    )


def call_table(
    calls: DataFrame,
    definition: Definition,
    address: str | None = None,
    prefer_success: bool = False,
) -> DataFrame:
    """Return one row per transaction and contract calling the function, with a typed ``inp_`` column per argument."""
    deduped = deduplicate_calls(
        filter_matching_calls(calls, definition, address),
        ["contract_address"],
        prefer_success,
    )
    return decode_typed_arguments(deduped, definition, CALL_METADATA_COLUMNS)


def with_route_key(calls: DataFrame) -> DataFrame:
    """Keep calls that have a contract address and a function selector, and add the selector as ``sig_hash``."""
    return filter_function_calls(calls).withColumnRenamed("selector", "sig_hash")


def route_calls(calls: DataFrame, routes: Lookup) -> DataFrame:
    """Join calls to their views, keeping one call per view and transaction."""
    return join_routes(
        with_route_key(calls),
        routes,
        collapse=lambda df: deduplicate_calls(df, ROUTE_KEY),
    )


def decode_calls(
    calls: DataFrame,
    routes: Lookup,
    extra: Sequence[str] = (),
    blocks: range | None = None,
) -> DataFrame:
    """Decode arguments into ``args_json``, with one row per view and transaction, including failed calls.

    Unlike a filter on the result, the ``blocks`` range is always pushed down to the scans.
    """
    if blocks is not None:
        calls = calls.where(
            F.col("txn_block_number").between(blocks.start, blocks.stop - 1)
        )
    decoded = decode_json_arguments(route_calls(calls, routes), FUNCTION)
    return decoded.selectExpr(
        "view_name", *CALL_METADATA_COLUMNS, "args_json", "decode_error", *extra
    )


def decode_distinct_calls(calls: DataFrame, routes: Lookup) -> DataFrame:
    """Decode every distinct call in a transaction, with its ``call_count``, instead of keeping only one."""

    def count_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*ROUTE_KEY, *TRANSACTION_KEY, "error", "input").agg(
            F.expr("count(*) AS call_count")
        )

    decoded = decode_json_arguments(
        join_routes(with_route_key(calls), routes, collapse=count_duplicates), FUNCTION
    )
    return decoded.selectExpr(
        "view_name",
        *TRANSACTION_KEY,
        "error",
        "args_json",
        "decode_error",
        "call_count",
    )
