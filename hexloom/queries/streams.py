"""Replay raw tables through streaming jobs in micro-batches and read the stored output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.operators.calls import union_calls
from hexloom.operators.catalog import DEFINITION_KEY
from hexloom.operators.definition import EVENT, FUNCTION
from hexloom.operators.registry import PAIR_KEY
from hexloom.operators.view_list import VIEW_KEY
from hexloom.plans.parallel import run_concurrently
from hexloom.plans.producer import produce
from hexloom.plans.publication import Publication
from hexloom.queries.common import CUTOFF, DataFolder, new_publication
from hexloom.sources import queue
from hexloom.sources.history import ContractHistory
from hexloom.sources.raw import (
    CHAIN_TABLES,
    DELIVERIES,
    LOGS,
    REGISTRY,
    TRACES,
    TRANSACTIONS,
    RawTable,
)
from hexloom.sources.workspace import PARQUET_OPTIONS, checkpoint, new_scratch_path
from hexloom.streaming.consumers import (
    DEFAULT_ATTEMPTS,
    Consumer,
    ViewListUpdater,
    WorkItemConsumer,
    name_gate,
)
from hexloom.streaming.decoders import CallDecoder, CatalogBuilder, EventDecoder
from hexloom.streaming.feeds import is_in_time_range, split_time_ranges, replay
from hexloom.streaming.live import LivePublisher
from hexloom.streaming.publishers import ContractPublisher, WorkItemPublisher
from hexloom.streaming.tallies import (
    ContractActivationTracker,
    TokenBalanceAggregator,
    HourlyEventCounter,
)


def stream_work_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer, consume its queue, and return the outcome of every work item."""
    folder = new_scratch_path(spark, "work-items")
    produce(DataFolder(spark, data_dir).selected, folder)
    consumer = WorkItemConsumer(spark, folder)
    consumer.catch_up(queue.receive(spark, f"{folder}/queue"))
    return consumer.outcomes.read().drop("attempt")


def consume_queue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate deliveries, acknowledge the valid ones, dead-letter the invalid ones, and return all outcomes."""
    consumer = Consumer(spark, new_scratch_path(spark, "consumer"))
    consumer.catch_up(replay(spark, DELIVERIES, data_dir))
    return consumer.outcomes.read().drop("sent_at", "received_at")


def apply_queued_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the views from accepted deliveries into a copy of the view list and return the result."""
    folder = new_scratch_path(spark, "consumer")
    updater = ViewListUpdater(spark, folder, DataFolder(spark, data_dir).views)
    Consumer(spark, folder, effect=updater).catch_up(
        replay(spark, DELIVERIES, data_dir)
    )
    return updater.current().select(*VIEW_KEY, "action", "message_id", "created_at")


def stream_publish_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each contract's events and calls as its message arrives, and return a per-view report."""
    data = DataFolder(spark, data_dir)
    folder = new_scratch_path(spark, "consumer")
    publisher = ContractPublisher(
        spark,
        folder,
        data.registry,
        ContractHistory(spark, f"{folder}/history", data.chain),
    )
    Consumer(spark, folder, effect=publisher).catch_up(
        replay(spark, DELIVERIES, data_dir)
    )
    return publisher.publication.report().select(
        "view_name", "contract_address", "kind", "row_count", "decode_errors"
    )


def stream_replace_views(
    spark: SparkSession, data_dir: str, namespace: str = "dev"
) -> DataFrame:
    """Enqueue the ABIs loaded before the cutoff, then the rest. Newer ABIs replace views shared with older ones."""
    data = DataFolder(spark, data_dir)
    folder = new_scratch_path(spark, "consumer")
    publisher = WorkItemPublisher(
        spark, folder, ContractHistory(spark, f"{folder}/history", data.chain)
    )
    consumer = WorkItemConsumer(spark, folder, publisher)
    pairs = checkpoint(data.selected)
    first_loaded_at = F.col("first_loaded_at")
    for time_filter in (first_loaded_at < CUTOFF, first_loaded_at >= CUTOFF):
        produce(pairs.where(time_filter), folder, namespace, sent_at=first_loaded_at)
        consumer.catch_up(queue.receive(spark, f"{folder}/queue"))
    definition_columns = [
        "view_name",
        "contract_address",
        "abi_id",
        "sig_hash",
        "inputs_json",
        "sent_at",
    ]
    return publisher.publication.report(definition_columns).select(
        *definition_columns, "row_count", "decode_errors"
    )


def stream_live_publication(
    spark: SparkSession, data_dir: str, namespace: str = "dev", batches: int = 3
) -> DataFrame:
    """Replay work items and chain data by time range through one job that updates all views, and return their rows."""
    data = DataFolder(spark, data_dir)
    landing_dir = new_scratch_path(spark, "landing")
    job = LivePublisher(spark, new_scratch_path(spark, "live"))
    pairs = checkpoint(data.selected)

    def append_to_landing(table: RawTable, df: DataFrame, time_range: range) -> None:
        batch_df = df.where(is_in_time_range("loaded_at", time_range))
        batch_df.write.mode("append").options(**PARQUET_OPTIONS).parquet(
            table.path(landing_dir)
        )

    def enqueue_work_items(time_range: range) -> None:
        batch_df = pairs.where(is_in_time_range("first_loaded_at", time_range))
        produce(batch_df, job.folder, namespace, sent_at=F.col("first_loaded_at"))

    for time_range in split_time_ranges(data.logs, batches):
        load_tasks = [
            partial(append_to_landing, table, df, time_range)
            for table, df in zip(CHAIN_TABLES, data.chain)
        ]
        run_concurrently(spark, [partial(enqueue_work_items, time_range), *load_tasks])
        job.catch_up(job.feeds(landing_dir))
    return job.publication.all_rows(["abi_id", "kind"])


def redeliver_failed_items(
    spark: SparkSession, data_dir: str, max_attempts: int = DEFAULT_ATTEMPTS
) -> DataFrame:
    """Publish work items whose names may conflict with the view list, retry failures, and return their final states.

    A name held by a managed view is locked for one attempt. A name held by another user is locked permanently.
    """
    data = DataFolder(spark, data_dir)
    folder = new_scratch_path(spark, "consumer")
    produce(data.selected, folder)
    publisher = WorkItemPublisher(
        spark, folder, ContractHistory(spark, f"{folder}/history", data.chain)
    )
    consumer = WorkItemConsumer(
        spark, folder, publisher, name_gate(data.views, locked_attempts=1), max_attempts
    )
    consumer.catch_up(queue.receive(spark, consumer.queue_folder))
    views_by_pair = publisher.publication.report(["view_name", *PAIR_KEY]).groupBy(
        *PAIR_KEY
    )
    totals = views_by_pair.agg(
        F.expr("count(*) AS view_count"), F.expr("sum(row_count) AS row_count")
    )
    return consumer.item_states().join(totals, PAIR_KEY, "left").fillna(0)


def _prepare_decoding_streams(
    spark: SparkSession, data_dir: str, *tables: RawTable
) -> tuple[Publication, list[DataFrame]]:
    """Write the manifest and prepare the replay streams concurrently, since they are independent."""
    replay_tasks = [partial(replay, spark, table, data_dir) for table in tables]
    data = DataFolder(spark, data_dir)
    publication, *streams = run_concurrently(
        spark, [lambda: new_publication(spark, data.manifest), *replay_tasks]
    )
    return publication, streams


def stream_decoded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and store logs as they arrive."""
    publication, (logs,) = _prepare_decoding_streams(spark, data_dir, LOGS)
    EventDecoder(publication).catch_up(logs)
    return publication.decoded(EVENT)


def stream_decoded_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and upsert transactions and traces as they arrive."""
    publication, streams = _prepare_decoding_streams(
        spark, data_dir, TRANSACTIONS, TRACES
    )
    CallDecoder(publication).catch_up(union_calls(*streams))
    return publication.decoded(FUNCTION)


def stream_signature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored signature catalog as ABIs are added to the registry."""
    builder = CatalogBuilder(spark, new_scratch_path(spark, "catalog"))
    builder.catch_up(replay(spark, REGISTRY, data_dir))
    return builder.catalog.read().select(
        *DEFINITION_KEY, "view_name", "sig_hash", "inputs_json", "first_loaded_at"
    )


def stream_contract_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the log stream for registered contracts that reach the activity threshold for decoding."""
    tracker = ContractActivationTracker(
        spark,
        new_scratch_path(spark, "activation"),
        DataFolder(spark, data_dir).registry,
    )
    tracker.catch_up(replay(spark, LOGS, data_dir))
    return tracker.current()


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count distinct logs by contract, event and hour, handling late and duplicate records."""
    counter = HourlyEventCounter(spark, new_scratch_path(spark, "hourly"))
    counter.catch_up(replay(spark, LOGS, data_dir))
    return counter.current()


def stream_token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact token balances as logs arrive, applying each transfer exactly once."""
    aggregator = TokenBalanceAggregator(spark, new_scratch_path(spark, "balances"))
    aggregator.catch_up(replay(spark, LOGS, data_dir))
    return aggregator.current().drop("transfers_in", "transfers_out")
