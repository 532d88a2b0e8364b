"""Keep all views up to date as contracts are added, from one stream of work items, logs, transactions and traces."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from hexloom.operators.calls import union_calls
from hexloom.operators.definition import EVENT
from hexloom.operators.generations import is_maintained_by
from hexloom.plans.parallel import run_concurrently
from hexloom.plans.publication import KINDS
from hexloom.plans.publishing import prepare_decoded_rows
from hexloom.plans.sql_catalog import SqlCatalog
from hexloom.sources import queue
from hexloom.sources.history import ContractHistory
from hexloom.sources.raw import CHAIN_TABLES, Chain
from hexloom.sources.workspace import observe, materialize_to_parquet
from hexloom.streaming.consumers import DEFAULT_ATTEMPTS, WorkItemConsumer
from hexloom.streaming.decoders import ManifestRouteLookup
from hexloom.streaming.feeds import read_parquet_stream
from hexloom.streaming.job import BatchId, StreamJob, append_once, lacks_batch
from hexloom.streaming.publishers import WorkItemPublisher

_LIVE_JOB_NAME = "live"
_STREAM_NAMES = ("items", *Chain._fields)


def union_streams(work_items: DataFrame, chain: Chain) -> DataFrame:
    """Union the four streams with one struct column per source. Each row populates only its source's column."""
    streams = (
        df.selectExpr(f"struct(*) AS {name}")
        for name, df in zip(_STREAM_NAMES, (work_items, *chain))
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), streams
    )


class LivePublisher(StreamJob):
    """Keeps every view complete after each batch, whether its chain rows arrive before or after its work item.

    Each batch first appends its chain rows to ``history`` and to existing views, then publishes its
    work items, backfilling each from the full history. The batch is thus the high-water mark: a row
    reaches a view by streaming or by backfill, never both. Each table commits the batch ID with its
    rows, so a batch replayed after a restart runs only the remaining steps.

    Other runs may modify the publication between batches. Views they drop receive no more rows. Views they
    create or replace may be ahead of or behind the high-water mark, so they are backfilled again.
    ``prior_chain`` holds any historical chain data that the streams will not deliver.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        prior_chain: Chain | None = None,
        catalog: SqlCatalog | None = None,
        max_attempts: int = DEFAULT_ATTEMPTS,
    ):
        super().__init__(spark, folder)
        self.history = ContractHistory(spark, f"{folder}/arrived")
        if prior_chain is not None:
            self._remember(prior_chain, BatchId("earlier", 0))
        self._publisher = WorkItemPublisher(
            spark, folder, self.history, catalog=catalog, kept_by=_LIVE_JOB_NAME
        )
        self.consumer = WorkItemConsumer(
            spark, folder, self._publisher, max_attempts=max_attempts
        )
        self.publication = self._publisher.publication
        self._routes = {
            kind: ManifestRouteLookup(self.publication, kind, _LIVE_JOB_NAME)
            for kind in KINDS
        }
        self._own_version = None

    def feeds(self, data_folder: str) -> DataFrame:
        """Build the input stream from this job's queue and the three chain tables in ``data_folder``."""
        chain = Chain(
            *(
                read_parquet_stream(self.spark, table, table.path(data_folder))
                for table in CHAIN_TABLES
            )
        )
        return union_streams(
            queue.receive(self.spark, self.consumer.queue_folder), chain
        )

    def process(self, batch: DataFrame, batch_id: BatchId) -> None:
        batch, observation = observe(batch, n_items="count(items)")
        batch = materialize_to_parquet(batch)
        work_items, *chain_dfs = (
            batch.where(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in _STREAM_NAMES
        )
        chain = Chain(*chain_dfs)
        manifest = self.publication.manifest
        self.publication.refresh()
        has_external_changes = manifest.exists and manifest.version != self._own_version

        view_updates = [
            partial(self._extend_views, kind, chain, batch_id) for kind in KINDS
        ]
        run_concurrently(
            self.spark, [partial(self._remember, chain, batch_id), *view_updates]
        )
        if observation.get["n_items"] or not manifest.exists:
            self.consumer.process(work_items, batch_id)
        if has_external_changes:
            self._adopt_views()
        self._own_version = manifest.version

    def has_sent_itself_work(self) -> bool:
        return self.consumer.has_sent_itself_work()

    def _remember(self, chain: Chain, batch_id: BatchId) -> None:
        writes = [
            partial(append_once, table, df, batch_id)
            for table, df in zip(self.history.copies, chain)
        ]
        run_concurrently(self.spark, writes)

    def _extend_views(self, kind: str, chain: Chain, batch_id: BatchId) -> None:
        table = self.publication.table(kind)
        if not lacks_batch(table, batch_id):
            return
        source_df = (
            chain.logs
            if kind == EVENT
            else union_calls(chain.transactions, chain.traces)
        )
        if (
            self.publication.manifest.exists
            and (routes := self._routes[kind].for_batch(source_df)).size
        ):
            append_once(table, prepare_decoded_rows(chain, routes, kind), batch_id)
        else:
            # Commit the batch ID anyway, so a replay does not append to the views this batch is about to backfill.
            table.record(**{batch_id.note: batch_id.number})

    def _adopt_views(self) -> None:
        views = self.publication.manifest.read()
        if not (
            external_views := views.where(
                f"NOT {is_maintained_by(views, _LIVE_JOB_NAME)}"
            )
        ).isEmpty():
            self._publisher.publish(external_views)
