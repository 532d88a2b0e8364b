"""Streaming jobs that keep the catalog and decoded tables in sync with the raw tables."""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hexloom.operators.catalog import DEFAULT_NAMESPACE, DEFINITION_KEY, build_catalog
from hexloom.operators.definition import EVENT, FUNCTION
from hexloom.operators.events import LOG_KEY
from hexloom.operators.generations import is_maintained_by
from hexloom.operators.lookup import Lookup
from hexloom.operators.ordering import first_per_key
from hexloom.operators.overlap import exclude_backfilled_events, get_log_positions
from hexloom.operators.registry import PAIR_KEY, parsed_registry
from hexloom.operators.routing import build_routes
from hexloom.plans.parallel import run_concurrently, repartition_across_cores
from hexloom.plans.publication import HAS_RETIRED_ROWS, Publication, in_block_ranges
from hexloom.plans.publishing import (
    IS_BACKFILLED,
    prepare_call_rows,
    prepare_event_rows,
)
from hexloom.sources.stored import StoredTable
from hexloom.sources.workspace import checkpoint
from hexloom.streaming.job import BatchId, StreamJob, append_once, lacks_batch


class ManifestRouteLookup:
    """Static side of a stream-static join: manifest views of one kind, optionally limited to the ``kept_by`` job."""

    def __init__(self, publication: Publication, kind: str, kept_by: str | None = None):
        self._publication = publication
        self._kind = kind
        self._kept_by = kept_by
        self._version, self._all = None, None

    def for_batch(self, batch: DataFrame) -> Lookup:
        """Return the routes for a batch of logs or calls.

        If all routes fit in a broadcast, they are cached until the manifest version changes. Otherwise only the
        batch's contracts are looked up, so cost scales with their count rather than the total number of views.
        """
        manifest = self._publication.manifest
        if self._all is None or (
            self._all.fits_broadcast() and self._version != manifest.version
        ):
            self._version, self._all = manifest.version, self._routes(manifest.read())
        if self._all.fits_broadcast():
            return self._all
        contracts = (
            batch.selectExpr("address AS contract_address")
            if self._kind == EVENT
            else batch
        )
        return self._routes(self._publication.views_of(contracts))

    def _routes(self, views: DataFrame) -> Lookup:
        return build_routes(
            (
                views.where(is_maintained_by(views, self._kept_by))
                if self._kept_by
                else views
            ),
            self._kind,
        )


class _StreamDecoder(StreamJob):
    """Decodes each micro-batch using the latest manifest.

    This lets other runs create, replace and drop views between batches. Those runs backfill a view's
    history, and the stream appends all subsequent rows.
    """

    def __init__(self, publication: Publication, kind: str):
        super().__init__(publication.spark, publication.folder)
        self._publication = publication
        self._table = publication.table(kind)
        self._routes = ManifestRouteLookup(publication, kind)

    @abstractmethod
    def _decode(self, batch: DataFrame, routes: Lookup) -> DataFrame:
        """Return the decoded rows to append for a batch."""

    def process(self, batch: DataFrame, batch_id: BatchId) -> None:
        manifest = self._publication.manifest
        table = self._table
        table.reload()
        manifest.reload()
        if manifest.exists and lacks_batch(table, batch_id):
            metadata = {batch_id.note: batch_id.number, "manifest": manifest.version}
            if table.notes.get("manifest", manifest.version) != manifest.version:
                metadata[HAS_RETIRED_ROWS] = True
            table.append(self._decode(batch, self._routes.for_batch(batch)), **metadata)


class EventDecoder(_StreamDecoder):
    """Decodes a stream of logs and appends them to a publication's events table.

    After the first batch, a view's backfill may read ahead of the stream. The stream therefore records the
    position of each incoming log and appends only the occurrences missing from the backfill, regardless of
    arrival order. If the stream starts mid-chain, pass the preceding logs as ``prior_logs``. Otherwise, a
    duplicate of one of those logs is mistaken for an occurrence that was already backfilled.
    """

    def __init__(self, publication: Publication, prior_logs: DataFrame | None = None):
        super().__init__(publication, EVENT)
        self._arrivals = publication.arrivals
        self._earlier = prior_logs

    def _has_backfills(self) -> bool:
        return self._table.exists and IS_BACKFILLED in self._table.read([]).columns

    def _arrived_near(self, events: DataFrame) -> DataFrame:
        """Return the positions of all logs seen so far in the block ranges of ``events``."""
        block_ranges = self._arrivals.partitions_of(events)
        positions = self._arrivals.read(block_ranges)
        return (
            positions
            if self._earlier is None
            else positions.union(
                get_log_positions(self._earlier.where(in_block_ranges(block_ranges)))
            )
        )

    def _decode(self, batch: DataFrame, routes: Lookup) -> DataFrame:
        events = prepare_event_rows(repartition_across_cores(batch, LOG_KEY), routes)
        if not self._has_backfills():
            return events
        events = checkpoint(events)
        backfilled = self._table.read(self._table.partitions_of(events)).where(
            IS_BACKFILLED
        )
        return exclude_backfilled_events(events, backfilled, self._arrived_near(events))

    def process(self, batch: DataFrame, batch_id: BatchId) -> None:
        self._table.reload()
        self._arrivals.reload()
        write_arrivals = partial(
            append_once, self._arrivals, get_log_positions(batch), batch_id
        )
        write_events = partial(super().process, batch, batch_id)
        if self._arrivals.exists and not self._has_backfills():
            run_concurrently(self.spark, [write_arrivals, write_events])
        else:
            # Write arrivals first: other runs use them to detect the stream, and they resolve backfill overlap.
            write_arrivals()
            write_events()


class CallDecoder(_StreamDecoder):
    """Decodes a stream of calls and upserts them into a publication's calls table.

    The input is ``union_calls`` of the transaction and trace streams. A trace may arrive long before
    or after its transaction, and can change a stored call from successful to failed.
    """

    def __init__(self, publication: Publication):
        super().__init__(publication, FUNCTION)

    def _decode(self, batch: DataFrame, routes: Lookup) -> DataFrame:
        return prepare_call_rows(batch, routes)


class CatalogBuilder(StreamJob):
    """Merges a stream of registry rows into a stored catalog and writes invalid ABIs to ``rejects``."""

    def __init__(
        self, spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE
    ):
        super().__init__(spark, folder)
        self._namespace = namespace
        self.catalog = StoredTable(
            spark,
            f"{folder}/catalog",
            merge=lambda df: first_per_key(df, DEFINITION_KEY, "first_loaded_at"),
        )
        self.rejects = StoredTable(
            spark, f"{folder}/rejects", merge=lambda rejects: rejects.distinct()
        )

    def process(self, batch: DataFrame, batch_id: BatchId) -> None:
        parsed_df = checkpoint(parsed_registry(batch))
        invalid_df = parsed_df.where("reason IS NOT NULL").select(*PAIR_KEY, "reason")
        writes = [
            lambda: append_once(
                self.catalog, build_catalog(parsed_df, self._namespace), batch_id
            ),
            lambda: append_once(self.rejects, invalid_df, batch_id),
        ]
        run_concurrently(self.spark, writes)
