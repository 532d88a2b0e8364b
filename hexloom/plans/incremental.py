"""Incrementally update stored events and calls in batch runs that decode only new rows.

Rows can arrive late, so the watermark tracks ``loaded_at`` instead of the block number. A run commits
its rows and watermark atomically and is idempotent. The first run rebuilds the table from scratch.
While a loader is still writing, pass an ``until`` up to which its rows are complete.
"""

from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.functions.time import DAY_MICROS, IS_LATE, utc_date
from hexloom.operators.calls import TRANSACTION_KEY, union_calls
from hexloom.operators.catalog import DEFAULT_NAMESPACE
from hexloom.operators.definition import EVENT, FUNCTION
from hexloom.operators.events import decode_events
from hexloom.operators.generations import (
    GENERATION_KEY,
    carry_over_generations,
    is_maintained_by,
    new_generation,
    with_generation,
)
from hexloom.operators.lookup import Lookup
from hexloom.operators.manifest import build_manifest_from_pairs
from hexloom.operators.routing import build_routes
from hexloom.operators.selection import Selection, log_counts, select_pairs
from hexloom.plans.publication import HAS_RETIRED_ROWS, Publication
from hexloom.plans.publishing import (
    prepare_call_rows,
    add_missing_view_columns,
    prepare_event_rows,
)
from hexloom.sources.raw import Chain
from hexloom.sources.stored import StoredTable
from hexloom.sources.workspace import checkpoint

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MAINTAINER_JOB = "update"


def _loaded_before(micros: int | None) -> str:
    return "false" if micros is None else f"loaded_at < timestamp_micros({micros})"


@dataclass(frozen=True)
class _Run:
    """A run's number and the half-open ``loaded_at`` interval it processes, in epoch microseconds."""

    number: int
    since: int | None
    until: int | None

    @classmethod
    def next(
        cls, table: StoredTable, sources: list[DataFrame], until: datetime | None
    ) -> "_Run":
        run_number = table.notes.get("run", 0) + 1
        since = table.notes.get("read_until")
        if until is None:
            unprocessed = [df.where(f"NOT {_loaded_before(since)}") for df in sources]
            upper_bounds = [
                df.selectExpr("unix_micros(max(loaded_at)) + 1").first()[0]
                for df in unprocessed
            ]
        else:
            upper_bounds = [(until - _EPOCH) // timedelta(microseconds=1)]
        return cls(
            run_number,
            since,
            max(
                (end for end in [since, *upper_bounds] if end is not None), default=None
            ),
        )

    @property
    def is_new(self) -> str:
        return f"NOT {_loaded_before(self.since)} AND {_loaded_before(self.until)}"

    @property
    def notes(self) -> dict:
        return {"run": self.number, "read_until": self.until}


def merge_action(baseline_run: int) -> str:
    """Return an SQL expression that labels a row ``inserted``, ``updated`` or ``kept`` since ``baseline_run``."""
    return f"""CASE WHEN first_run > {baseline_run} THEN 'inserted'
                    WHEN last_run > {baseline_run} THEN 'updated'
                    ELSE 'kept' END AS merge_action"""


def _with_run_numbers(df: DataFrame, run: _Run) -> DataFrame:
    return df.selectExpr("*", f"{run.number} AS first_run", f"{run.number} AS last_run")


def _compute_cumulative_log_counts(
    publication: Publication, logs: DataFrame, run: _Run
) -> DataFrame:
    """Update and return each contract's log count as of the end of the run. Only uncounted logs are read."""
    counts = StoredTable(
        publication.spark,
        f"{publication.folder}/log_counts",
        merge=lambda df: df.groupBy("contract_address").agg(
            F.expr("sum(log_count) AS log_count")
        ),
    )
    watermark = counts.notes.get("read_until")
    if watermark is None or (run.until is not None and watermark < run.until):
        counts.append(
            log_counts(logs.where(replace(run, since=watermark).is_new)), **run.notes
        )
    return counts.read()


def merge_events(
    publication: Publication,
    registry: DataFrame,
    logs: DataFrame,
    until: datetime | None = None,
    selection: Selection = Selection(),
    namespace: str = DEFAULT_NAMESPACE,
) -> int:
    """Deduplicate and append the logs loaded since the last run and before ``until``. Returns the run number.

    New views, such as those of a contract that has just reached the log threshold, are backfilled.
    So are views that another job has published since, because their rows may end at any point.
    ``selection`` only controls which views are created or replaced. All others remain and receive the new logs.
    """
    publication.refresh()
    run = _Run.next(publication.events, [logs], until)
    generation = new_generation()
    selected_pairs = select_pairs(
        registry, _compute_cumulative_log_counts(publication, logs, run), selection
    )
    views = Lookup.of(build_manifest_from_pairs(selected_pairs, namespace))
    stored = (
        publication.manifest.read()
        if publication.manifest.exists
        else views.rows.limit(0)
    )
    desired = views.rows.unionByName(
        views.join(stored, ["table_name"], "left_anti"), allowMissingColumns=True
    )
    # Calls are upserted, so their views can be reused regardless of which rows another job has written.
    reusable = stored.where(
        f"kind = '{FUNCTION}' OR {is_maintained_by(stored, _MAINTAINER_JOB)} OR {run.since is None}"
    )
    manifest = checkpoint(
        carry_over_generations(desired, reusable, generation).withColumn(
            "kept_by", F.lit(_MAINTAINER_JOB)
        )
    )
    new_views = Lookup.of(manifest.where(f"generation = {generation}"))
    if new_views.size and any(
        table.exists
        for table in (publication.manifest, publication.events, publication.calls)
    ):
        publication.expect_retired_rows()

    # Also write new logs to the views being replaced, in case the run fails before committing the manifest.
    target_views = manifest.unionByName(
        new_views.join(reusable, ["table_name"], "left_semi"), allowMissingColumns=True
    )
    events = prepare_event_rows(
        logs.where(run.is_new), build_routes(target_views, EVENT)
    )
    if new_views.size and run.since is not None:
        events = events.unionByName(
            prepare_event_rows(
                logs.where(_loaded_before(run.since)),
                build_routes(new_views.rows, EVENT),
            )
        )
    write = (
        publication.events.overwrite if run.since is None else publication.events.append
    )
    # Duplicate logs have the same loaded_at, so deduplicating within a run is sufficient.
    write(
        _with_run_numbers(events.distinct(), run),
        **run.notes,
        **{HAS_RETIRED_ROWS: publication.events.notes.get(HAS_RETIRED_ROWS, False)},
    )
    publication.revise(manifest)
    return run.number


def _merge_calls_with_run_numbers(calls: DataFrame) -> DataFrame:
    """Merge stored and incoming calls, preferring failures. Advance ``last_run`` only if success or args change."""
    merge_keys = [*GENERATION_KEY, "contract_address", *TRANSACTION_KEY]
    merged = calls.groupBy(*merge_keys).agg(
        F.expr("min(struct(success, error, input, args_json, decode_error)) AS kept"),
        F.expr("min(struct(last_run, first_run, success, args_json)) AS stored"),
        F.expr("max(last_run) AS latest_run"),
    )
    is_unchanged = (
        "kept.success = stored.success AND kept.args_json <=> stored.args_json"
    )
    return merged.selectExpr(
        *merge_keys,
        "kept.*",
        "stored.first_run",
        f"IF({is_unchanged}, stored.last_run, latest_run) AS last_run",
    )


def _sync_calls_with_manifest(
    publication: Publication, transactions: DataFrame, traces: DataFrame, run: _Run
) -> None:
    """If the stored manifest has changed since the last sync, backfill calls for its new view generations."""
    synced_views = StoredTable(
        publication.spark, f"{publication.folder}/merged_call_views"
    )
    manifest_folders = publication.manifest.folders_in_use()
    if synced_views.notes.get("source") == manifest_folders:
        return
    views = with_generation(publication.manifest.read()).where(f"kind = '{FUNCTION}'")
    if run.since is not None:
        publication.expect_retired_rows()
        if (
            new_routes := build_routes(
                views.join(synced_views.read(), GENERATION_KEY, "left_anti"), FUNCTION
            )
        ).size:
            historical_calls = union_calls(
                *(df.where(_loaded_before(run.since)) for df in (transactions, traces))
            )
            publication.calls.append(
                _with_run_numbers(prepare_call_rows(historical_calls, new_routes), run)
            )
    synced_views.overwrite(views.select(GENERATION_KEY), source=manifest_folders)


def merge_calls(
    publication: Publication,
    transactions: DataFrame,
    traces: DataFrame,
    until: datetime | None = None,
) -> int:
    """Upsert the calls loaded since the last run and before ``until``. Returns the run number.

    Views come from the stored manifest, and new views are backfilled. A late-arriving trace can
    turn a success into a failure. Only stored calls that share a view and a block with an
    incoming call are rewritten.
    """
    publication.refresh()
    table = publication.calls
    run = _Run.next(table, [transactions, traces], until)
    _sync_calls_with_manifest(publication, transactions, traces, run)
    calls = union_calls(transactions.where(run.is_new), traces.where(run.is_new))
    decoded = _with_run_numbers(
        prepare_call_rows(calls, publication.routes(FUNCTION)), run
    )
    if run.since is None:
        table.overwrite(decoded, **run.notes)
    else:
        incoming = checkpoint(decoded)
        join_keys = [*GENERATION_KEY, "txn_block_number"]
        stored = table.read(table.partitions_of(incoming))
        matched = Lookup.of(incoming.select(*join_keys).distinct()).join(
            stored, join_keys, "left_semi"
        )
        table.append(
            _merge_calls_with_run_numbers(matched.unionByName(incoming)), **run.notes
        )
    return run.number


def update(
    publication: Publication,
    registry: DataFrame,
    chain: Chain,
    until: datetime | None = None,
    selection: Selection = Selection(),
    namespace: str = DEFAULT_NAMESPACE,
) -> int:
    """Update the manifest, events and calls, and return the run number. Entry point for scheduled runs."""
    run_number = merge_events(
        publication, registry, chain.logs, until, selection, namespace
    )
    merge_calls(publication, chain.transactions, chain.traces, until)
    add_missing_view_columns(publication)
    return run_number


class DailyEvents:
    """Decoded events partitioned by UTC block date, so that individual days can be rebuilt."""

    def __init__(self, spark: SparkSession, path: str, routes: Lookup):
        sort_columns = ["view_name", "evt_block_number", "evt_index"]
        self.table = StoredTable(
            spark, path, partition_by="unix_date(block_date)", sort_by=sort_columns
        )
        self._routes = routes

    def store(self, logs: DataFrame) -> None:
        """Overwrite the whole table with the events decoded from ``logs``."""
        self.table.overwrite(self._decode(logs))

    def backfill(self, logs: DataFrame, start_date: date, end_date: date) -> None:
        """Rebuild the partitions in an inclusive date range. No other day is read or written."""
        days = range(
            (start_date - _EPOCH.date()).days, (end_date - _EPOCH.date()).days + 1
        )
        start, end = (
            f"timestamp_micros({day * DAY_MICROS})" for day in (days.start, days.stop)
        )
        logs_in_range = logs.where(
            f"block_timestamp >= {start} AND block_timestamp < {end}"
        )
        self.table.append(self._decode(logs_in_range), replacing=days)

    def _decode(self, logs: DataFrame) -> DataFrame:
        extra_columns = [
            f"{utc_date('block_timestamp')} AS block_date",
            f"{IS_LATE} AS is_late",
        ]
        return decode_events(logs, self._routes, extra_columns)
