"""Decode raw logs into events."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.functions.text import first_topic
from hexloom.operators.decoding import (
    is_well_formed,
    decode_json_arguments,
    decode_typed_arguments,
    with_layout,
)
from hexloom.operators.definition import EVENT, Definition
from hexloom.operators.lookup import Lookup
from hexloom.operators.routing import ROUTE_KEY, join_routes

# These two columns uniquely identify a log and define chain order.
LOG_KEY = ["block_number", "log_index"]

EVENT_ORDER = ["evt_block_number", "evt_index"]
EVENT_METADATA_COLUMNS = [
    "address AS contract_address",
    "block_number AS evt_block_number",
    "transaction_hash AS evt_tx_hash",
    "log_index AS evt_index",
]

# The only event attributes that can be derived from a log without an ABI.
EVENT_SHAPE_COLUMNS = [
    f"{first_topic('topics')} AS sig_hash",
    "size(split(topics, ',')) - 1 AS indexed_count",
]


def matches_signature_hash(definition: Definition) -> str:
    """Return a SQL predicate that checks whether a log's first topic is the event's signature hash."""
    return f"startswith(topics, '{definition.sig_hash}')"


def is_event(definition: Definition) -> str:
    """Return a SQL predicate that checks whether a log is a well-formed instance of the event."""
    return (
        f"IF({matches_signature_hash(definition)}, {is_well_formed(definition)}, false)"
    )


def filter_matching_logs(
    logs: DataFrame, definition: Definition, address: str | None = None
) -> DataFrame:
    """Filter logs by event and, optionally, by contract address. Both predicates are pushed down to the scan."""
    logs = logs.where(F.col("topics").startswith(definition.sig_hash))
    return logs if address is None else logs.where(F.col("address") == address)


def event_table(
    logs: DataFrame, definition: Definition, address: str | None = None
) -> DataFrame:
    """Return one row per log of the event, with a typed ``inp_`` column per argument."""
    return decode_typed_arguments(
        filter_matching_logs(logs, definition, address),
        definition,
        EVENT_METADATA_COLUMNS,
    )


def distinct_logs(logs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate logs, selecting the log key and the given expressions.

    Logs with the same key are exact duplicates, so a hash aggregate over just the required columns is enough.
    """
    return logs.selectExpr(*LOG_KEY, *columns).distinct()


def decode_well_formed_events(logs: DataFrame, definition: Definition) -> DataFrame:
    """Return the event's well-formed logs from all contracts, with the decoded ``inp_`` columns added."""
    return decode_typed_arguments(
        filter_matching_logs(logs, definition),
        definition,
        logs.columns,
        keep_malformed=False,
    )


def decode_distinct_events(
    logs: DataFrame, definition: Definition, columns: Sequence[str]
) -> DataFrame:
    """Decode and deduplicate the event's well-formed logs, selecting the log key and the given expressions."""
    return distinct_logs(decode_well_formed_events(logs, definition), columns)


def _with_route_key(logs: DataFrame) -> DataFrame:
    return logs.selectExpr(
        "*", "address AS contract_address", f"{first_topic('topics')} AS sig_hash"
    )


def route_logs(logs: DataFrame, routes: Lookup, how: str = "inner") -> DataFrame:
    """Join each log to its views on contract address and signature hash."""
    return join_routes(_with_route_key(logs), routes, how)


def decode_events(
    logs: DataFrame,
    routes: Lookup,
    extra: Sequence[str] = (),
    blocks: range | None = None,
) -> DataFrame:
    """Return one row per log and matching view, with the decoded arguments in ``args_json``.

    Unlike a filter on the result, the ``blocks`` range is always pushed down to the scan.
    """
    if blocks is not None:
        logs = logs.where(F.col("block_number").between(blocks.start, blocks.stop - 1))
    decoded_df = decode_json_arguments(route_logs(logs, routes), EVENT)
    return decoded_df.selectExpr(
        "view_name", *EVENT_METADATA_COLUMNS, "args_json", "decode_error", *extra
    )


def explode_event_arguments(logs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return one row per argument of every distinct, well-formed event, with its value as a string."""
    views = manifest.where(f"kind = '{EVENT}'")
    routes = Lookup.of(with_layout(views, EVENT, [*ROUTE_KEY, "view_name", "inputs"]))
    deduplicate = partial(distinct_logs, columns=[*ROUTE_KEY, "topics", "data"])
    args_df = decode_json_arguments(
        join_routes(_with_route_key(logs), routes, collapse=deduplicate), EVENT
    ).selectExpr(
        "view_name",
        "block_number AS evt_block_number",
        "log_index AS evt_index",
        """inline(transform(members, (member, i) -> named_struct(
            'input_index', bigint(i),
            'input_name', inputs[i].name,
            'input_type', inputs[i].type,
            'json', substr(member, length(layout.slots[i].key) + 1))))""",
    )
    return args_df.selectExpr(
        "* EXCEPT (json)",
        r"""CASE WHEN NOT startswith(json, '"') THEN json
                 WHEN NOT contains(json, '\\') THEN substr(json, 2, length(json) - 2)
                 ELSE from_json(concat('[', json, ']'), 'array<string>')[0] END AS input_value""",
    )
