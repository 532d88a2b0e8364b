"""Write to a publication: in full, by block range, or incrementally for changed views."""

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hexloom.operators.calls import union_calls, decode_calls
from hexloom.operators.catalog import (
    DEFAULT_NAMESPACE,
    plan_contracts,
    get_publishable_definitions,
    get_rejected_contracts,
)
from hexloom.operators.definition import EVENT, FUNCTION
from hexloom.operators.events import LOG_KEY, decode_events
from hexloom.operators.generations import (
    GENERATION_KEY,
    carry_over_generations,
    assign_generation,
    new_generation,
    with_generation,
)
from hexloom.operators.lookup import Lookup
from hexloom.operators.manifest import find_shadowed_views, deduplicate_views
from hexloom.operators.registry import PAIR_KEY
from hexloom.operators.routing import compute_manifest_and_routes
from hexloom.operators.selection import Selection, select_contracts
from hexloom.operators.typed_views import describe_view_columns
from hexloom.operators.validation import find_undecodable_calls, find_undecodable_logs
from hexloom.plans.parallel import run_concurrently, repartition_across_cores
from hexloom.plans.publication import (
    KINDS,
    HAS_RETIRED_ROWS,
    Publication,
    block_range_start,
    in_block_ranges,
)
from hexloom.sources.raw import Chain
from hexloom.sources.stored import StoredTable
from hexloom.sources.workspace import checkpoint, observe

log = logging.getLogger(__name__)

# Flags events that a batch run wrote to a stream-fed table. The stream may not have processed them yet.
IS_BACKFILLED = "is_backfilled"


def prepare_event_rows(
    logs: DataFrame, routes: Lookup, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Decode events and tag each with its view's generation."""
    return decode_events(logs, routes, extra=["generation", *extra_columns])


def prepare_call_rows(calls: DataFrame, routes: Lookup) -> DataFrame:
    """Decode calls, keeping the columns needed to rank them against later calls from the same transaction."""
    return decode_calls(calls, routes, extra=["generation", "error", "input"])


def prepare_decoded_rows(chain: Chain, routes: Lookup, kind: str) -> DataFrame:
    """Decode the chain's events or calls into the publication's storage schema."""
    if kind == EVENT:
        return prepare_event_rows(chain.logs, routes)
    return prepare_call_rows(union_calls(chain.transactions, chain.traces), routes)


def prepare_view_columns(manifest: DataFrame) -> DataFrame:
    """Return column metadata for the manifest's views, tagged with each view's generation."""
    return describe_view_columns(with_generation(manifest), GENERATION_KEY)


def _load_stored_routes(publication: Publication) -> dict[str, Lookup]:
    return dict(
        zip(
            KINDS,
            run_concurrently(
                publication.spark, [partial(publication.routes, kind) for kind in KINDS]
            ),
        )
    )


def publish_definitions(publication: Publication, manifest: DataFrame) -> None:
    """Write the manifest and its column metadata, which is all that live views require."""
    publication.columns.overwrite(
        prepare_view_columns(publication.define_anew(manifest))
    )


def add_missing_view_columns(publication: Publication) -> None:
    """Add column metadata for view generations that have none yet."""
    columns = publication.columns
    views = with_generation(publication.manifest.read())
    version_metadata = {"manifest": publication.manifest.version}
    if not columns.partitions:
        columns.overwrite(prepare_view_columns(views), **version_metadata)
    elif columns.notes.get("manifest") != publication.manifest.version:
        missing_views = views.join(
            columns.read().select(GENERATION_KEY).distinct(),
            GENERATION_KEY,
            "left_anti",
        )
        columns.append(
            prepare_view_columns(missing_views),
            **version_metadata,
            **{HAS_RETIRED_ROWS: True},
        )


def _backfill_flag_columns(publication: Publication) -> list[str]:
    return [f"true AS {IS_BACKFILLED}"] if publication.arrivals.exists else []


def _store_events(publication: Publication, logs: DataFrame, routes: Lookup) -> None:
    publication.events.overwrite(
        prepare_event_rows(
            repartition_across_cores(logs, LOG_KEY),
            routes,
            _backfill_flag_columns(publication),
        )
    )


def _store_calls(publication: Publication, calls: DataFrame, routes: Lookup) -> None:
    publication.calls.overwrite(prepare_call_rows(calls, routes))


def publish_events(
    publication: Publication, logs: DataFrame, manifest: DataFrame
) -> None:
    """Decode logs using the manifest, and overwrite the stored manifest and events."""
    views, routes = compute_manifest_and_routes(manifest, [EVENT])
    store_rows = partial(_store_events, publication, logs, routes[EVENT])
    run_concurrently(
        publication.spark, [store_rows, partial(publication.define_anew, views.rows)]
    )


def publish_calls(
    publication: Publication, calls: DataFrame, manifest: DataFrame
) -> None:
    """Decode calls using the manifest, and overwrite the stored manifest and calls."""
    views, routes = compute_manifest_and_routes(manifest, [FUNCTION])
    store_rows = partial(_store_calls, publication, calls, routes[FUNCTION])
    run_concurrently(
        publication.spark, [store_rows, partial(publication.define_anew, views.rows)]
    )


def _build_write_jobs(
    publication: Publication, chain: Chain, views: Lookup, routes: dict[str, Lookup]
) -> list[Callable]:
    """Build the jobs that write a manifest and its derived tables. They can run concurrently."""
    return [
        lambda: _store_calls(
            publication, union_calls(chain.transactions, chain.traces), routes[FUNCTION]
        ),
        lambda: _store_events(publication, chain.logs, routes[EVENT]),
        lambda: publication.columns.overwrite(prepare_view_columns(views.rows)),
        lambda: publication.define_anew(views.rows),
    ]


def publish(publication: Publication, chain: Chain, manifest: DataFrame) -> None:
    """Overwrite the publication with the manifest, its column metadata and all decoded rows."""
    publication.refresh()
    run_concurrently(
        publication.spark,
        _build_write_jobs(
            publication,
            chain,
            *compute_manifest_and_routes(manifest.drop("kept_by"), KINDS),
        ),
    )


def _backfill(
    publication: Publication,
    chain: Chain,
    views: DataFrame,
    routes: dict[str, Lookup],
    generation: int,
) -> None:
    """Append the views' full history and column metadata under a generation not yet visible to readers.

    If a stream writes to the events table, backfilled events are flagged so that it does not duplicate them.
    """
    flag_columns = _backfill_flag_columns(publication)

    def append(table: StoredTable, df: DataFrame) -> None:
        table.append(
            assign_generation(df, generation),
            has_new_keys=True,
            **{HAS_RETIRED_ROWS: True},
        )

    write_jobs = [
        lambda: append(
            publication.calls, prepare_decoded_rows(chain, routes[FUNCTION], FUNCTION)
        ),
        lambda: append(
            publication.events,
            prepare_event_rows(chain.logs, routes[EVENT], flag_columns),
        ),
        lambda: append(publication.columns, describe_view_columns(views)),
    ]
    run_concurrently(publication.spark, write_jobs)


def create_or_replace(
    publication: Publication, chain: Chain, views: Lookup, routes: dict[str, Lookup]
) -> None:
    """Upsert views by name and backfill their full history, leaving other views unchanged.

    Only rows for these views are written. They become visible atomically when the manifest is committed,
    so an interrupted run has no visible effect and is safe to retry.
    """
    generation = new_generation()
    _backfill(publication, chain, views.rows, routes, generation)
    publication.define(assign_generation(views.rows, generation))


def unpublish_all(publication: Publication) -> None:
    """Remove all views with their column metadata and rows. The next incremental run starts from scratch."""
    publication.refresh()
    for table in (
        publication.events,
        publication.calls,
        publication.columns,
        publication.manifest,
    ):
        if table.exists:
            table.append(table.read([]), replacing=table.partitions, read_until=None)


def _find_partitions_with_retired_rows(
    table: StoredTable, generations: DataFrame
) -> list[Row]:
    """Return the ``number`` and the ``stored`` and ``retired`` row counts of each partition with retired rows."""
    row_counts = (
        table.read()
        .groupBy(F.expr(table.partition).alias("number"), *GENERATION_KEY)
        .count()
    )
    flagged_counts = row_counts.join(
        generations.selectExpr("*", "true AS is_current"), GENERATION_KEY, "left"
    )
    partition_stats = flagged_counts.groupBy("number").agg(
        F.expr("sum(count) AS stored"),
        F.expr("sum(count) FILTER (WHERE is_current IS NULL) AS retired"),
    )
    return partition_stats.where("retired > 0").collect()


def purge_retired_rows(publication: Publication, min_share: float = 0.0) -> int:
    """Rewrite partitions to drop their retired rows, and return the number of rows removed.

    A partition is skipped unless at least ``min_share`` of its rows are retired. This bounds write amplification:
    at 0.2, at most four rows are rewritten per row removed, regardless of table size. Query results are
    unchanged, but reads skip the manifest join once a table has no retired rows.
    """
    if not 0 <= min_share <= 1:
        raise ValueError("the share of retired rows must be between 0 and 1")
    publication.refresh()
    publication.manifest.compact()
    generations = publication.generations()

    def purge_table(table: StoredTable) -> int:
        partition_stats = _find_partitions_with_retired_rows(table, generations)
        to_purge = {
            row.number: row.retired
            for row in partition_stats
            if row.retired >= min_share * row.stored
        }
        current_rows = publication.without_retired(table, list(to_purge))
        table.append(
            current_rows,
            replacing=to_purge,
            **{HAS_RETIRED_ROWS: len(to_purge) < len(partition_stats)},
        )
        return sum(to_purge.values())

    candidate_tables = [
        table
        for table in publication.tables()
        if table.exists and table.notes.get(HAS_RETIRED_ROWS)
    ]
    return sum(
        run_concurrently(
            publication.spark,
            [partial(purge_table, table) for table in candidate_tables],
        )
    )


def quarantine(publication: Publication, chain: Chain) -> DataFrame:
    """Write the raw payloads that the manifest's views cannot decode, with reasons, and return the stored rows."""
    routes = _load_stored_routes(publication)
    logs = find_undecodable_logs(chain.logs, routes[EVENT])
    calls = find_undecodable_calls(
        union_calls(chain.transactions, chain.traces), routes[FUNCTION]
    )
    return publication.quarantine.overwrite(logs.unionByName(calls))


def publish_contracts(
    publication: Publication,
    registry: DataFrame,
    chain: Chain,
    selection: Selection = Selection(),
    namespace: str = DEFAULT_NAMESPACE,
) -> dict[str, int]:
    """Run the full pipeline (select contracts, resolve their views, decode and write) and return its metrics.

    Views are created or replaced, never removed, so other contracts and namespaces are unaffected.
    Unpublishable ABIs and definitions dropped in a view name conflict go to the rejects table.
    """
    publication.refresh()
    selected = select_contracts(registry, chain.logs, selection)
    plan, pair_metrics = observe(
        plan_contracts(selected, namespace).drop("abi"),
        selected_abis="count(*)",
        rejected_abis="count_if(outcome != 'planned')",
    )
    plan = checkpoint(plan)
    candidates = get_publishable_definitions(plan, namespace)
    timestamped_views = deduplicate_views(candidates).withColumn(
        "sent_at", F.lit(datetime.now(UTC))
    )
    manifest, view_metrics = observe(timestamped_views, views="count(*)")
    views, routes = compute_manifest_and_routes(manifest, KINDS)
    if publication.manifest.exists or publication.arrivals.exists:
        write_jobs = [partial(create_or_replace, publication, chain, views, routes)]
    else:
        write_jobs = _build_write_jobs(publication, chain, views, routes)

    def write_rejects() -> None:
        shadowed_views = find_shadowed_views(candidates, views).selectExpr(
            *PAIR_KEY, "'manifest' AS stage", "'name_taken' AS reason", "view_name"
        )
        publication.rejects.append(
            get_rejected_contracts(plan).unionByName(
                shadowed_views, allowMissingColumns=True
            )
        )

    run_concurrently(publication.spark, [*write_jobs, write_rejects])
    metrics = pair_metrics.get | view_metrics.get
    publication.manifest.record(**metrics)
    log.info("published %s", metrics)
    return metrics


def republish(publication: Publication, chain: Chain, manifest: DataFrame) -> None:
    """Update the publication to a new manifest, decoding and writing only new or changed views.

    Replaced and removed views are retired in the last step, when the manifest is committed, so an
    interrupted run has no visible effect and is safe to retry.
    """
    publication.refresh()
    stored_manifest = (
        publication.manifest.read()
        if publication.manifest.exists
        else manifest.limit(0)
    )
    generation = new_generation()
    manifest = checkpoint(carry_over_generations(manifest, stored_manifest, generation))
    changed_views, routes = compute_manifest_and_routes(
        manifest.where(f"generation = {generation}"), KINDS
    )
    _backfill(publication, chain, changed_views.rows, routes, generation)
    publication.revise(manifest)


class RangePublisher:
    """Publishes the stored manifest in batches of block ranges, and can resume after an interruption."""

    def __init__(self, publication: Publication, chain: Chain):
        self._publication = publication
        self._chain = chain
        self._progress = StoredTable(
            publication.spark, f"{publication.folder}/progress"
        )
        self._routes = _load_stored_routes(publication)

    def complete_ranges(self) -> list[int]:
        """Return the start blocks of the ranges marked complete for the current manifest."""
        metadata = self._progress.notes
        is_current = (
            metadata.get("manifest") == self._publication.manifest.folders_in_use()
        )
        return metadata["complete"] if is_current else []

    def pending_ranges(self) -> list[int]:
        """Return the start blocks of the chain's ranges that are not yet complete."""
        range_start_dfs = [
            df.selectExpr(block_range_start("block_number")) for df in self._chain
        ]
        ranges = {
            start
            for (start,) in reduce(DataFrame.union, range_start_dfs)
            .distinct()
            .collect()
        }
        return sorted(ranges.difference(self.complete_ranges()))

    def write(self, ranges: Sequence[int]) -> None:
        """Decode and write the given ranges, overwriting any output from an earlier attempt."""
        chain = self._chain.where(in_block_ranges(ranges))

        def write_rows(kind: str) -> None:
            stale_partitions = self._publication.partitions_in_ranges(kind, ranges)
            self._publication.table(kind).append(
                prepare_decoded_rows(chain, self._routes[kind], kind),
                replacing=stale_partitions,
            )

        run_concurrently(
            self._publication.spark, [partial(write_rows, kind) for kind in KINDS]
        )

    def record(self, ranges: Sequence[int]) -> None:
        """Mark written ranges as complete so that later runs skip them."""
        completed = sorted({*self.complete_ranges(), *ranges})
        self._progress.record(
            complete=completed, manifest=self._publication.manifest.folders_in_use()
        )

    def run(self, ranges_per_step: int = 20) -> None:
        """Publish all pending ranges. An interruption loses at most one batch of work."""
        for ranges in list(batched(self.pending_ranges(), ranges_per_step)) or [()]:
            self.write(ranges)
            self.record(ranges)
