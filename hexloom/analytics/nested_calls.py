"""Flatten calls with array arguments: marketplace orders and multicall batches."""

from functools import reduce

from pyspark.sql import DataFrame

from hexloom.analytics.standards import FILL_ORDER, MULTICALL
from hexloom.functions.abi_types import abi_type
from hexloom.functions.payloads import INPUT_START
from hexloom.functions.text import SELECTOR_LENGTH, is_hex, selector
from hexloom.functions.typed_values import value_in_bounds, typed_member_exprs
from hexloom.operators.calls import TRANSACTION_KEY, call_table
from hexloom.operators.decoding import decode_json_arguments
from hexloom.operators.definition import FUNCTION
from hexloom.operators.routing import ROUTE_KEY, build_declared_routes
from hexloom.sources.workspace import checkpoint, observe, materialize_to_parquet

_LEVELS_PER_PASS = 4


def explode_order_legs(calls: DataFrame) -> DataFrame:
    """Return one row per leg of each filled order. An empty or malformed order still produces one row."""
    orders = call_table(calls, FILL_ORDER).selectExpr(
        "contract_address",
        *TRANSACTION_KEY,
        "success",
        "inline(array(inp_order)) AS (maker, legs, expiry, memo)",
    )
    legs = orders.selectExpr(
        "* EXCEPT (legs)", "posexplode_outer(legs) AS (place, leg)"
    )
    return legs.selectExpr(
        "* EXCEPT (place, leg)",
        "bigint(place) AS leg_index",
        "leg._0 AS token",
        "leg._1 AS amount",
    )


def _inner_calls_expr(payload: str) -> str:
    """Build a SQL expression for the inner calls of a well-formed multicall, or null for any other payload."""
    arguments_type = abi_type("(bytes[])")
    (elements_expr,) = typed_member_exprs(arguments_type, payload, INPUT_START)
    bounds_checked_expr = f"IF({value_in_bounds(arguments_type, payload, INPUT_START)}, {elements_expr}, NULL)"
    return f"IF(startswith({payload}, '{MULTICALL.sig_hash}') AND {is_hex(payload)}, {bounds_checked_expr}, NULL)"


def _explode_one_level(df: DataFrame) -> DataFrame:
    """Explode each well-formed batch into its inner calls. Other rows pass through with ``is_open`` set to false."""
    elements_expr = (
        f"coalesce(IF(is_open, {_inner_calls_expr('payload')}, NULL), array(NULL))"
    )
    # Keep the payload only on leaf rows, to avoid copying a batch's payload to each of its inner calls.
    with_elements = df.selectExpr(
        "*", f"explode(array({elements_expr})) AS elements"
    ).selectExpr(
        "txn_hash",
        "contract_address",
        "path",
        "elements",
        "IF(get(elements, 0) IS NULL, payload, NULL) AS leaf",
    )
    return with_elements.selectExpr(
        "* EXCEPT (elements)", "posexplode(elements) AS (place, element)"
    ).selectExpr(
        "txn_hash",
        "contract_address",
        "coalesce(element, leaf) AS payload",
        "IF(element IS NULL, path, array_append(path, place)) AS path",
        f"coalesce(startswith(element, '{MULTICALL.sig_hash}'), false) AS is_open",
    )


def flatten_multicalls(transactions: DataFrame) -> DataFrame:
    """Flatten arbitrarily nested multicalls into leaf calls, each with its index path.

    Batches are exploded one level at a time into one row per inner call. The rows are materialized
    every few levels, and only the remaining batches continue to the next iteration.
    """
    batches = (
        transactions.where(f"startswith(input, '{MULTICALL.sig_hash}')")
        .selectExpr(
            "hash AS txn_hash", "to_address AS contract_address", "input AS payload"
        )
        .distinct()
        .selectExpr("*", "CAST(array() AS ARRAY<INT>) AS path", "true AS is_open")
    )
    leaf_dfs = []
    while True:
        for _ in range(_LEVELS_PER_PASS):
            batches = _explode_one_level(batches)
        exploded, observation = observe(batches, still_open="count_if(is_open)")
        exploded = materialize_to_parquet(exploded)
        leaf_dfs.append(exploded.where("NOT is_open"))
        if not observation.get["still_open"]:
            break
        batches = exploded.where("is_open").hint("rebalance")
    return reduce(DataFrame.union, leaf_dfs).selectExpr(
        "txn_hash",
        "contract_address",
        "array_join(CAST(path AS ARRAY<STRING>), '.') AS call_path",
        "bigint(size(path)) AS call_depth",
        f"IF(length(payload) >= {SELECTOR_LENGTH}, {selector('payload')}, NULL) AS selector",
        "payload",
    )


def decode_multicalls(transactions: DataFrame, registry: DataFrame) -> DataFrame:
    """Decode the leaf calls of multicalls using the ABI of the contract that executes the batch.

    These router contracts often have too few logs to be published. Calls that the ABI does not
    declare are kept undecoded.
    """
    leaf_calls = checkpoint(
        flatten_multicalls(transactions).withColumnsRenamed(
            {"selector": "sig_hash", "payload": "input"}
        )
    )
    decoded = decode_json_arguments(
        build_declared_routes(registry, leaf_calls, FUNCTION).join(
            leaf_calls, ROUTE_KEY, "left"
        ),
        FUNCTION,
    )
    return decoded.select(
        "txn_hash", "contract_address", "call_path", "signature", "args_json"
    )
