"""Skew-resistant row numbers, running totals and as-of values.

A plain window processes each group in a single task, however large the group. Here the rows are
range-partitioned into *slices*: contiguous, roughly equal ranges of the sort order. Each slice is
processed independently, then adjusted using aggregates of the preceding or following slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.operators.lookup import Lookup
from hexloom.sources.workspace import checkpoint

# monotonically_increasing_id stores the row index within a partition in its low 33 bits.
_ROWS_PER_ID_PARTITION = 2**33
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def first_per_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the first row for each key, sorted by the SQL expression ``order``."""
    return top_per_key(rows, key, order, 1, "_rank").drop("_rank")


def top_per_key(
    rows: DataFrame, key: Sequence[str], order: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows for each key, with a 1-based rank in ``rank_col``.

    For limits up to 1,000, Spark drops the other rows before the shuffle, so hot keys cause no skew.
    """
    rank_expr = f"bigint(_place) AS {rank_col}"
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order}) AS _place"
    )
    return (
        rows.selectExpr("*", row_number_expr)
        .where(f"_place <= {limit}")
        .selectExpr("* EXCEPT (_place)", rank_expr)
    )


def _repartition_by_range(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    # Break ties by input partition ID so that large groups with equal sort keys are also split.
    tagged_df = rows.selectExpr("*", "spark_partition_id() AS _origin")
    return tagged_df.repartitionByRange(*order, "_origin").drop("_origin")


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive 1-based row numbers, globally or ``within`` each value of a non-null key."""
    order = [*within, *order]
    partitioned_df = checkpoint(
        _repartition_by_range(rows, order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _id",
        )
    )
    # Safe to collect: there is only one count per partition.
    row_counts = dict(partitioned_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (row_counts.get(slice_id, 0) for slice_id in range(max(row_counts, default=0))),
        initial=1,
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    numbered_df = partitioned_df.selectExpr(
        "* EXCEPT (_slice, _id)",
        f"{offset_expr} + _id % {_ROWS_PER_ID_PARTITION} AS {output_col}",
    )
    if not within:
        return numbered_df
    group_starts = Lookup.of(
        numbered_df.groupBy(*within).agg(F.min(output_col).alias("_first"))
    )
    return (
        group_starts.join(numbered_df, within)
        .withColumn(output_col, F.expr(f"{output_col} - _first + 1"))
        .drop("_first")
    )


@dataclass(frozen=True)
class RunningValue:
    """SQL templates for computing a window function across slices.

    ``local`` computes the value within a slice and ``summary`` aggregates a slice. ``carried``
    derives a carry-over from the other slices' aggregates, and ``combined`` merges it with ``local``.
    """

    local: str
    summary: str
    carried: str
    combined: str


def running_sum(column: str) -> RunningValue:
    """Define the cumulative sum of a column, including the current row."""
    return RunningValue(
        f"sum({column}) OVER ({{window}} ROWS UNBOUNDED PRECEDING)",
        f"sum({column})",
        f"sum({{summary}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        "{local} + coalesce({carried}, 0)",
    )


def last_non_null_before(column: str) -> RunningValue:
    """Define the last non-null value before each row. The column must increase with the sort order."""
    return RunningValue(
        f"last({column}, true) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        f"max({column})",
        f"max({{summary}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        "coalesce({local}, {carried})",
    )


def next_value(column: str) -> RunningValue:
    """Define the next row's value. The column must be non-null and increase with the sort order."""
    return RunningValue(
        f"lead({column}) OVER ({{window}})",
        f"min({column})",
        "lead({summary}) OVER ({window})",
        "coalesce({local}, {carried})",
    )


def with_running_values(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **values: RunningValue
) -> DataFrame:
    """Add running value columns per key. Keys must be non-null and the sort order must have no ties."""
    partitioned_df = checkpoint(
        _repartition_by_range(rows, [*key, *order]).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    key_sql = ", ".join(key)
    local_window = f"PARTITION BY {key_sql}, _slice ORDER BY {', '.join(order)}"
    cross_slice_window = f"PARTITION BY {key_sql} ORDER BY _slice"

    summary_df = partitioned_df.groupBy(*key, "_slice").agg(
        *(F.expr(f"{spec.summary} AS _summary_{name}") for name, spec in values.items())
    )
    carry_exprs = [
        spec.carried.format(summary=f"_summary_{name}", window=cross_slice_window)
        + f" AS _carried_{name}"
        for name, spec in values.items()
    ]
    # Only keys that span a slice boundary have a carry-over, so this has at most two rows per slice.
    carry_df = summary_df.selectExpr(*key, "_slice", *carry_exprs).where(
        " OR ".join(f"_carried_{name} IS NOT NULL" for name in values)
    )
    combined_exprs = [
        spec.combined.format(
            local=spec.local.format(window=local_window), carried=f"_carried_{name}"
        )
        + f" AS {name}"
        for name, spec in values.items()
    ]
    return partitioned_df.join(
        F.broadcast(carry_df), [*key, "_slice"], "left"
    ).selectExpr(*rows.columns, *combined_exprs)
