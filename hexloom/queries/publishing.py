"""Batch jobs that bulk-decode, persist and incrementally update all published views."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.analytics.standards import TRANSFER
from hexloom.functions.time import IS_LATE
from hexloom.operators.calls import (
    decode_calls,
    decode_distinct_calls,
    traces_to_calls,
    with_route_key,
)
from hexloom.operators.catalog import DEFAULT_NAMESPACE
from hexloom.operators.definition import EVENT, FUNCTION, Definition
from hexloom.operators.events import decode_events, explode_event_arguments, route_logs
from hexloom.operators.lookup import Lookup
from hexloom.operators.manifest import build_manifest, diff_manifests
from hexloom.operators.routing import join_routes, build_routes
from hexloom.operators.selection import Selection
from hexloom.operators.typed_views import (
    FIXED_COLUMNS,
    parse_typed_arguments,
    find_compatible_views,
)
from hexloom.plans.forks import retract_calls, with_fork_status
from hexloom.plans.incremental import (
    DailyEvents,
    merge_action,
    merge_calls,
    merge_events,
)
from hexloom.plans.publication import Publication, block_range_start
from hexloom.plans.publishing import (
    RangePublisher,
    publish,
    publish_calls,
    publish_contracts,
    publish_definitions,
    publish_events,
    purge_retired_rows,
    quarantine,
    republish,
)
from hexloom.queries.common import CUTOFF, DataFolder, new_publication
from hexloom.sources.workspace import new_scratch_path


def route_by_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every log, transaction and trace to its matching published views, without decoding."""
    data = DataFolder(spark, data_dir)
    view_columns = ["view_name", "signature", "kind", "contract_address"]
    routes = Lookup.of(data.manifest.select(*view_columns, "sig_hash"))
    logs = route_logs(data.logs, routes).where(f"kind = '{EVENT}'")
    calls = join_routes(with_route_key(data.calls), routes).select(
        *view_columns, "txn_block_number", "txn_hash", "txn_index"
    )
    return logs.selectExpr(
        *view_columns,
        "block_number",
        "transaction_hash AS tx_hash",
        "log_index AS item_index",
    ).union(calls)


def decoded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the logs of all published events into named arguments, without persisting them."""
    data = DataFolder(spark, data_dir)
    return decode_events(data.logs, build_routes(data.manifest, EVENT))


def decoded_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the calls to all published functions into named arguments, without persisting them."""
    data = DataFolder(spark, data_dir)
    return decode_calls(data.calls, build_routes(data.manifest, FUNCTION))


def argument_columns(
    spark: SparkSession, data_dir: str, definition: Definition = TRANSFER
) -> DataFrame:
    """Bulk-decode all views of one event and parse the JSON arguments into typed columns."""
    data = DataFolder(spark, data_dir)
    routes = build_routes(find_compatible_views(data.manifest, definition), EVENT)
    decoded = decode_events(data.logs, routes)
    return parse_typed_arguments(
        decoded, definition, ["view_name", *FIXED_COLUMNS[EVENT]]
    )


def publish_event_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and store the logs of every published event."""
    data = DataFolder(spark, data_dir)
    publication = new_publication(spark)
    publish_events(publication, data.logs, data.manifest)
    return publication.decoded(EVENT)


def publish_call_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and store the calls to every published function, one per transaction."""
    data = DataFolder(spark, data_dir)
    publication = new_publication(spark)
    publish_calls(publication, data.calls, data.manifest)
    return publication.decoded(FUNCTION)


def decode_all_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select contracts, resolve their views, decode and store all rows, and return a per-view report."""
    data = DataFolder(spark, data_dir)
    publication = new_publication(spark)
    publish_contracts(publication, data.registry, data.chain)
    return publication.report()


def register_typed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a typed view for every published event and function, and list their columns.

    Decoding is deferred until a view is opened by name with ``Publication.live_views``.
    """
    publication = new_publication(spark)
    publish_definitions(publication, DataFolder(spark, data_dir).manifest)
    return publication.column_list()


def resume_interrupted_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure halfway through publishing, resume, and return totals by view and block range."""
    data = DataFolder(spark, data_dir)
    publication = new_publication(spark, data.manifest)
    interrupted_publisher = RangePublisher(publication, data.chain)
    ranges = interrupted_publisher.pending_ranges()
    midpoint = len(ranges) // 2
    interrupted_publisher.write(ranges[: midpoint + 1])
    interrupted_publisher.record(ranges[:midpoint])

    reopened = Publication(spark, publication.folder)
    RangePublisher(reopened, data.chain).run()
    return reopened.row_totals(
        f"{block_range_start('block_number')} AS range_start"
    ).drop("first_block", "last_block")


def decode_log_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode published events into one row per argument, so values can be searched across contracts."""
    data = DataFolder(spark, data_dir)
    return explode_event_arguments(data.logs, data.manifest)


def decode_every_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all distinct traced calls to published functions, including those the views deduplicate."""
    data = DataFolder(spark, data_dir)
    routes = build_routes(data.manifest, FUNCTION)
    return decode_distinct_calls(traces_to_calls(data.traces), routes)


def quarantine_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine logs and calls that match a view but cannot be decoded, with the failure reason."""
    data = DataFolder(spark, data_dir)
    return quarantine(new_publication(spark, data.manifest), data.chain)


def merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store events loaded before the cutoff, merge in the rest, and return each row with its merge action."""
    data = DataFolder(spark, data_dir)
    publication = new_publication(spark)
    first_run = merge_events(publication, data.registry, data.logs, until=CUTOFF)
    merge_events(publication, data.registry, data.logs)
    return publication.current(publication.events).selectExpr(
        "view_name",
        "evt_block_number",
        "evt_index",
        "evt_tx_hash",
        "args_json",
        merge_action(first_run),
    )


def merge_late_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store calls loaded before the cutoff, upsert the rest, and return each row with its merge action."""
    data = DataFolder(spark, data_dir)
    publication = new_publication(spark, data.manifest)
    first_run = merge_calls(publication, data.transactions, data.traces, until=CUTOFF)
    merge_calls(publication, data.transactions, data.traces)
    return publication.current(publication.calls).selectExpr(
        "view_name",
        "txn_hash",
        "txn_block_number",
        "txn_index",
        "success",
        "args_json",
        merge_action(first_run),
    )


def republish_changed_abis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish using the ABIs as of the cutoff, then update only the views affected by later ABIs."""
    data = DataFolder(spark, data_dir)
    publication = new_publication(spark)
    publish(
        publication,
        data.chain,
        build_manifest(data.registry.where(F.col("loaded_at") < CUTOFF), data.logs),
    )
    old_manifest = publication.manifest.read()
    counts_before = publication.row_totals().selectExpr(
        "view_name", "row_count AS rows_before"
    )

    republish(publication, data.chain, data.manifest)
    purge_retired_rows(publication)
    counts_after = publication.row_totals().selectExpr(
        "view_name", "row_count AS rows_after"
    )
    changes = diff_manifests(old_manifest, publication.manifest.read()).drop(
        "contract_address"
    )
    for counts in (counts_before, counts_after):
        changes = changes.join(counts.hint("merge"), "view_name", "left")
    return changes.fillna(0)


def extend_publication(
    spark: SparkSession,
    data_dir: str,
    selection: Selection | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Publish using the ABIs as of the cutoff, then upsert the requested contracts, leaving the rest unchanged."""
    data = DataFolder(spark, data_dir)
    publication = new_publication(spark)
    publish_contracts(
        publication, data.registry.where(F.col("loaded_at") < CUTOFF), data.chain
    )
    old_manifest = publication.manifest.read().selectExpr(
        "table_name", "sent_at AS first_sent_at"
    )

    selection = selection or Selection(addresses=data.requested)
    publish_contracts(publication, data.registry, data.chain, selection, namespace)
    definition_columns = [
        "view_name",
        "contract_address",
        "abi_id",
        "sig_hash",
        "inputs_json",
    ]
    action_expr = "IF(first_sent_at IS NULL, 'created', IF(first_sent_at = sent_at, 'kept', 'replaced'))"
    views = publication.report([*definition_columns, "table_name", "sent_at"]).join(
        old_manifest, "table_name", "left"
    )
    return views.selectExpr(
        *definition_columns, f"{action_expr} AS action", "row_count", "decode_errors"
    )


def retract_forked_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all decoded calls, retract those from orphaned blocks, and return both retained and retracted rows."""
    data = DataFolder(spark, data_dir)
    publication = new_publication(spark)
    publish_calls(publication, data.calls, data.manifest)
    retract_calls(publication, data.transactions)
    retained_calls = with_fork_status(
        publication.current(publication.calls), data.transactions
    )
    return retained_calls.unionByName(publication.retractions.read()).select(
        "view_name",
        "txn_hash",
        "txn_block_number",
        "txn_index",
        "success",
        "args_json",
        "canonical_block",
        "status",
    )


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 3, 8),
    last_day: date = date(2024, 3, 14),
) -> DataFrame:
    """Store events from on-time logs, backfill a date range from all logs, and return totals by view and day."""
    data = DataFolder(spark, data_dir)
    events = DailyEvents(
        spark,
        new_scratch_path(spark, "daily-events"),
        build_routes(data.manifest, EVENT),
    )
    events.store(data.logs.where(f"NOT {IS_LATE}"))
    events.backfill(data.logs, first_day, last_day)
    return (
        events.table.read()
        .groupBy("view_name", "block_date")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(is_late) AS late_rows"),
            F.expr("count_if(decode_error) AS decode_errors"),
        )
    )
