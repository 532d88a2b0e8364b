"""Detect malformed raw rows, and rows that cannot be decoded with their definition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.functions.payloads import TOPIC_STRIDE
from hexloom.functions.text import HEX_DIGIT, SELECTOR_LENGTH, WORD_DIGITS, is_hex
from hexloom.operators.calls import route_calls, traces_to_calls, transactions_to_calls
from hexloom.operators.decoding import with_fault
from hexloom.operators.definition import EVENT, FUNCTION
from hexloom.operators.events import route_logs
from hexloom.operators.lookup import Lookup

_TOPIC_PATTERN = f"0x{HEX_DIGIT}{{{WORD_DIGITS}}}"
_TOPIC_LIST_PATTERN = rf"^(?:{_TOPIC_PATTERN}(?:,{_TOPIC_PATTERN}){{0,3}})?\z"


def validate_logs(logs: DataFrame) -> DataFrame:
    """Deduplicate logs, adding a ``copies`` count and a ``status``: ``bad_topics``, ``bad_data`` or ``clean``."""
    deduplicated = logs.groupBy(*logs.columns).agg(F.expr("count(*) AS copies"))
    validated = deduplicated.selectExpr(
        "*",
        f"""CASE WHEN topics NOT RLIKE r'{_TOPIC_LIST_PATTERN}' THEN 'bad_topics'
                 WHEN NOT {is_hex("data")} THEN 'bad_data'
                 ELSE 'clean' END AS status""",
    )
    return validated.selectExpr(
        "*",
        f"IF(status = 'clean', (coalesce(octet_length(topics), 0) + 1) DIV {TOPIC_STRIDE}, NULL) AS topic_count",
        "IF(status = 'clean', octet_length(data) DIV 2 - 1, NULL) AS data_bytes",
    )


def validate_calls(transactions: DataFrame, traces: DataFrame) -> DataFrame:
    """Union transactions and traces as calls, adding ``origin`` and ``status`` columns.

    The status is ``no_transaction`` (a block reward), ``creation``, ``bad_input``, ``no_selector`` (a
    plain value transfer) or ``call``.
    """
    transaction_calls = transactions_to_calls(transactions).selectExpr(
        "*", "'transaction' AS origin"
    )
    trace_calls = traces_to_calls(traces).selectExpr("*", "'trace' AS origin")
    return transaction_calls.unionByName(trace_calls).selectExpr(
        "*",
        f"""CASE WHEN txn_hash IS NULL THEN 'no_transaction'
                 WHEN contract_address IS NULL THEN 'creation'
                 WHEN NOT {is_hex("input")} THEN 'bad_input'
                 WHEN octet_length(input) < {SELECTOR_LENGTH} THEN 'no_selector'
                 ELSE 'call' END AS status""",
    )


def _find_decode_faults(
    routed: DataFrame, kind: str, location_columns: list[str], payload_column: str
) -> DataFrame:
    # Use explode instead of a filter: predicate pushdown would evaluate the checks again.
    faults = with_fault(routed, kind).selectExpr(
        "view_name",
        f"'{kind}'",
        *location_columns,
        "explode(array_compact(array(fault)))",
        payload_column,
    )
    return faults.toDF(
        "view_name",
        "kind",
        "block_number",
        "tx_hash",
        "item_index",
        "reason",
        "payload",
    )


def find_undecodable_logs(logs: DataFrame, routes: Lookup) -> DataFrame:
    """Return the distinct logs that match a view but fail to decode, with the reason and raw data."""
    location_columns = ["block_number", "transaction_hash", "log_index"]
    return _find_decode_faults(
        route_logs(logs, routes), EVENT, location_columns, "data"
    ).distinct()


def find_undecodable_calls(calls: DataFrame, routes: Lookup) -> DataFrame:
    """Return the deduplicated calls that match a view but fail to decode, with the reason and raw input."""
    location_columns = ["txn_block_number", "txn_hash", "txn_index"]
    return _find_decode_faults(
        route_calls(calls, routes), FUNCTION, location_columns, "input"
    )
