"""Typed views of individual events and functions, decoded directly from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from hexloom.analytics.nested_calls import explode_order_legs, flatten_multicalls
from hexloom.analytics.standards import RECORD_SET, SWAP, TRANSFER, TRANSFER_CALL
from hexloom.operators.calls import call_table, filter_matching_calls
from hexloom.operators.definition import EVENT, FUNCTION, Definition
from hexloom.operators.events import event_table, filter_matching_logs
from hexloom.operators.ordering import number_rows
from hexloom.operators.typed_views import chain_order, create_view
from hexloom.queries.common import BUSIEST_TOKEN, DataFolder
from hexloom.sources.workspace import checkpoint


def _add_event_row_numbers(events: DataFrame) -> DataFrame:
    # Row numbering scans its input twice, and checkpointing is cheaper than decoding the logs again.
    return number_rows(checkpoint(events), chain_order(EVENT), "row_position")


def event_view(
    spark: SparkSession,
    data_dir: str,
    definition: Definition = TRANSFER,
    address: str = BUSIEST_TOKEN,
) -> DataFrame:
    """Create the view for one event of one contract and return its rows, numbered in chain order."""
    return _add_event_row_numbers(
        create_view(DataFolder(spark, data_dir).logs, definition, address)
    )


def function_view(
    spark: SparkSession,
    data_dir: str,
    definition: Definition = TRANSFER_CALL,
    address: str = BUSIEST_TOKEN,
) -> DataFrame:
    """Create the view for one function of one contract and return its rows, numbered in chain order."""
    view_df = create_view(DataFolder(spark, data_dir).calls, definition, address)
    return number_rows(view_df, chain_order(FUNCTION), "row_position")


def match_event_logs(
    spark: SparkSession,
    data_dir: str,
    definition: Definition = TRANSFER,
    address: str | None = None,
) -> DataFrame:
    """Return the raw logs that match an event, optionally filtered by contract address."""
    return filter_matching_logs(DataFolder(spark, data_dir).logs, definition, address)


def match_function_calls(
    spark: SparkSession,
    data_dir: str,
    definition: Definition = TRANSFER_CALL,
    address: str | None = None,
) -> DataFrame:
    """Return the raw transactions and traces that call a function, optionally filtered by contract address."""
    return filter_matching_calls(DataFolder(spark, data_dir).calls, definition, address)


def typed_events(
    spark: SparkSession, data_dir: str, definition: Definition = TRANSFER
) -> DataFrame:
    """Decode one event across all contracts, with a typed column per argument."""
    return event_table(DataFolder(spark, data_dir).logs, definition)


def typed_calls(
    spark: SparkSession, data_dir: str, definition: Definition = TRANSFER_CALL
) -> DataFrame:
    """Decode one function's calls across all contracts into typed argument columns, deduplicated per transaction."""
    return call_table(DataFolder(spark, data_dir).calls, definition)


def order_events(
    spark: SparkSession, data_dir: str, definition: Definition = TRANSFER
) -> DataFrame:
    """Decode one event across all contracts and number the rows by block and log index."""
    return _add_event_row_numbers(typed_events(spark, data_dir, definition))


def order_calls(
    spark: SparkSession, data_dir: str, definition: Definition = TRANSFER_CALL
) -> DataFrame:
    """Decode one function's calls across all contracts and number the rows by block and transaction index."""
    sort_columns = [*chain_order(FUNCTION), "contract_address"]
    return number_rows(
        typed_calls(spark, data_dir, definition), sort_columns, "row_position"
    )


def swap_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode pool Swap events, which have signed 256-bit amounts."""
    return typed_events(spark, data_dir, SWAP)


def record_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode RecordSet events, which have string, bytes and hashed indexed string arguments."""
    return typed_events(spark, data_dir, RECORD_SET)


def order_call_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every marketplace order into its legs."""
    return explode_order_legs(DataFolder(spark, data_dir).calls)


def unwrap_multicalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten multicall transactions into individual calls, at any nesting depth."""
    return flatten_multicalls(DataFolder(spark, data_dir).transactions)
