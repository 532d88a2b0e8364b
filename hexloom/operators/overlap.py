"""Reconcile the overlap between a stream and a backfill that read the same logs.

No timestamp or block number works as a cutoff: files arrive out of order, and a duplicate log keeps the
timestamps of the original. Occurrences are counted instead. A view holds as many copies of a log as the
backfill read or as have arrived so far, whichever is greater.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.operators.events import EVENT_ORDER
from hexloom.operators.generations import GENERATION_KEY
from hexloom.operators.lookup import Lookup

_EVENT_KEY = [*GENERATION_KEY, *EVENT_ORDER]
_MAX_COPIES_PER_EXPLODE = 10_000


def get_log_positions(logs: DataFrame) -> DataFrame:
    """Select each log's block number and log index, aliased to the event column names."""
    return logs.selectExpr("block_number AS evt_block_number", "log_index AS evt_index")


def _replicate_rows(df: DataFrame, count_expr: str) -> DataFrame:
    """Repeat each row ``count_expr`` times, exploding in chunks to avoid building one large array."""
    chunks = (
        f"explode(sequence(0L, {count_expr} - 1, {_MAX_COPIES_PER_EXPLODE}L)) AS _start"
    )
    copies = f"explode(array_repeat(0, int(least({count_expr} - _start, {_MAX_COPIES_PER_EXPLODE})))) AS _copy"
    return (
        df.where(f"{count_expr} > 0")
        .selectExpr("*", chunks)
        .selectExpr("*", copies)
        .drop("_start", "_copy")
    )


def exclude_backfilled_events(
    events: DataFrame, backfilled: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Remove from a batch of ``events`` the copies that are already in ``backfilled``.

    ``arrivals`` holds the position of every log received so far, including duplicates and this batch.
    ``events`` is scanned several times, but only overlapping events are shuffled, as one row per log.
    """
    positions = Lookup.of(events.select(EVENT_ORDER).distinct())

    def count_by(df: DataFrame, key: list[str], count_col: str) -> DataFrame:
        return df.groupBy(*key).agg(F.count("*").alias(count_col))

    stored = count_by(
        positions.join(backfilled.select(_EVENT_KEY), EVENT_ORDER, "left_semi"),
        _EVENT_KEY,
        "held",
    )
    overlap = Lookup.of(
        stored.join(
            count_by(positions.prune(arrivals, EVENT_ORDER), EVENT_ORDER, "arrived"),
            EVENT_ORDER,
        )
    )
    if not overlap.size:
        return events
    batch_counts = count_by(
        overlap.join(events, _EVENT_KEY),
        [*events.columns, "held", "arrived"],
        "offered",
    )
    missing_events = _replicate_rows(
        batch_counts, "least(offered, arrived - held)"
    ).select(events.columns)
    return missing_events.unionByName(overlap.join(events, _EVENT_KEY, "left_anti"))
