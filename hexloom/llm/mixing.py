"""Mix sources to target sizes by entropy balancing (Hainmueller, 2012).

Among the sampling rates that meet each source's target word count, this picks those closest in relative
entropy to sampling every document once. The rates are ``min(max_copies, exp(tilt * size))``, where a source's
tilt is the Lagrange multiplier of its constraint in the convex dual. Rates of long documents therefore
deviate most from 1, and as few documents as possible are dropped or duplicated.

A fitted mixture has one row per source. Applying it needs no per-document lookup table, shuffles no
text, and uses only built-in SQL functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.llm.frames import (
    WORD_PATTERN,
    materialize,
    temp_column_name,
    text_or_empty,
)
from hexloom.operators.lookup import Lookup
from hexloom.operators.ordering import (
    first_per_key,
    number_rows,
    running_sum,
    with_running_values,
)
from hexloom.sources.workspace import checkpoint, observe

# Wrap the source in a struct to get a null-safe join key.
_SOURCE_KEY_EXPR = "struct(source) AS origin"

# Pareto sampling (Rosén, 1997): ranking by this key makes inclusion probability follow the rate's fractional part.
_PRIORITY_EXPR = "try_divide(draw * (1 - rate % 1), (1 - draw) * (rate % 1))"

# Round up at or below the cutoff and down otherwise. Priorities listed in `flipped` are rounded the opposite way.
_SHOULD_ROUND_UP = (
    "((priority <= cutoff) IS TRUE) != (array_contains(flipped, priority) IS TRUE)"
)

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100

_ROUNDING_TOLERANCE = 1e-3
_MAX_FLIPS = 8


def _sampling_rate_expr(max_copies: int) -> str:
    return f"least({max_copies}D, exp(tilt * size)) AS rate"


def _size_and_draw_columns() -> list[Column]:
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 12) + 0.5) / 2**52
    return [
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        draw.alias("draw"),
    ]


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words, and a ``draw`` in (0, 1) hashed from its id and text."""
    return materialize(documents.select("doc_id", "source", *_size_and_draw_columns()))


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, with sources in code point order, nulls last."""
    numbered = number_rows(
        sizes.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weights = F.lit([float(weight) for weight in pattern])
    return numbered.select(
        "source",
        F.get(weights, ((F.col("place") - 1) % len(pattern)).cast("int")).alias(
            "weight"
        ),
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, fraction: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Compute each source's ``target`` by allocating ``fraction`` times the total word count by ``weight``.

    Targets are capped at ``max_copies`` times the source size, and the excess is redistributed by weight.
    Sources without a positive weight are omitted, and a source listed more than once uses its maximum weight.
    """
    caps = (
        sizes.selectExpr(_SOURCE_KEY_EXPR, "size")
        .groupBy("origin")
        .agg((F.sum("size") * max_copies).alias("most"))
    )
    weights = (
        weights.selectExpr(_SOURCE_KEY_EXPR, "weight")
        .groupBy("origin")
        .agg(F.max("weight").alias("weight"))
    )
    sources = checkpoint(caps.join(weights, "origin").where("weight > 0"))
    word_budget = fraction * (sizes.agg(F.sum("size")).first()[0] or 0)

    # Water-filling: raise the words per unit of weight until no more sources reach their cap.
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("most") <= F.col("weight") * words_per_weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("most"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or uncapped_weight is None:
            return sources.select(
                "origin.source",
                F.least("most", F.col("weight") * words_per_weight).alias("target"),
            )
        words_per_weight = (word_budget - (capped_words or 0)) / float(uncapped_weight)
        prev_n_capped = n_capped


def _initialize_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Return an initial ``tilt`` for each source, with ``low`` and ``high`` bounds that bracket the solution.

    The bounds are the tilts at which the shortest or the longest document has the source's mean rate.
    """
    source_stats = histogram.groupBy("origin").agg(
        F.expr("sum(words) AS source_size"),
        F.expr("coalesce(min(nullif(size, 0)), 1) AS shortest"),
        F.expr("greatest(max(size), 1) AS longest"),
        F.expr(
            "coalesce(exp(try_divide(sum(words * ln(size)), sum(words))), 1) AS typical"
        ),
    )
    targets = (
        targets.selectExpr(_SOURCE_KEY_EXPR, "target")
        .groupBy("origin")
        .agg(F.max("target").alias("target"))
    )
    return (
        source_stats.join(targets, "origin", "left")
        .withColumn(
            "target",
            F.expr(f"least(greatest(double(target), 0), {max_copies} * source_size)"),
        )
        .withColumn(
            "log_rate", F.expr("ln(greatest(try_divide(target, source_size), 1e-300D))")
        )
        .selectExpr(
            "origin",
            "source_size",
            "target",
            f"log_rate / IF(target IN (0, {max_copies} * source_size), shortest, typical) AS tilt",
            "least(log_rate / shortest, log_rate / longest) AS low",
            "greatest(log_rate / shortest, log_rate / longest) AS high",
        )
    )


def _solve_dual(
    histogram: DataFrame, initial_tilts: DataFrame, max_copies: int
) -> Lookup:
    """Solve for each source's ``tilt`` by Newton's method. ``missing`` is the word shortfall after flooring the rates.

    Each document belongs to one constraint, so the Hessian is diagonal and one aggregation updates all sources.
    The rate cap makes the gradient non-smooth, so a step outside the bracket falls back to bisection.
    """
    state = Lookup.of(initial_tilts)
    for _ in range(_MAX_ITERATIONS):
        derivatives = (
            state.join(histogram, ["origin"])
            .selectExpr("*", _sampling_rate_expr(max_copies))
            .groupBy(*initial_tilts.columns)
            .agg(
                F.expr("sum(words * rate) - target AS gradient"),
                F.expr(
                    f"sum(IF(rate < {max_copies}, rate * words * size, 0)) AS curvature"
                ),
                F.expr("target - sum(words * floor(rate)) AS missing"),
            )
            .withColumns(
                {
                    "solved": F.expr(
                        f"abs(gradient) <= greatest({_TOLERANCE} * target, 0.01)"
                    ),
                    "step": F.expr("tilt - try_divide(gradient, curvature)"),
                    "low": F.expr("IF(gradient < 0, tilt, low)"),
                    "high": F.expr("IF(gradient > 0, tilt, high)"),
                }
            )
        )
        next_tilt_expr = "IF(solved, tilt, IF(low < step AND step < high, step, sign(low) * sqrt(low * high)))"
        updated, metrics = observe(
            derivatives.withColumn("tilt", F.expr(next_tilt_expr)),
            unsolved="count_if(NOT solved)",
        )
        state = Lookup.of(updated.select(*initial_tilts.columns, "missing"))
        if not metrics.get["unsolved"]:
            return state
    raise RuntimeError(f"the tilts did not converge in {_MAX_ITERATIONS} iterations")


def _sum_fractional_words(
    sizes: DataFrame, tilts: Lookup, max_copies: int
) -> DataFrame:
    """Sum ``words`` by source and ``priority`` over the documents with a non-integer rate."""
    return (
        tilts.join(sizes.selectExpr(_SOURCE_KEY_EXPR, "size", "draw"), ["origin"])
        .selectExpr("*", _sampling_rate_expr(max_copies))
        .selectExpr("origin", "missing", "size", f"{_PRIORITY_EXPR} AS priority")
        .where("priority IS NOT NULL")
        .groupBy("origin", "missing", "priority")
        .agg(F.sum("size").alias("words"))
    )


def _build_rounding_candidates(tilts: Lookup, fractional_words: DataFrame) -> DataFrame:
    """Return two rows per source: a ``cutoff`` on each ``side`` of its target, with the remaining ``gap`` in words."""

    def last_cutoff_where(condition: str) -> Column:
        return F.expr(
            f"max(struct(priority AS cutoff, so_far)) FILTER (WHERE {condition})"
        )

    running_totals = with_running_values(
        fractional_words, ["origin"], ["priority"], so_far=running_sum("words")
    )
    cutoffs = running_totals.groupBy("origin").agg(
        last_cutoff_where("so_far <= missing").alias("below"),
        last_cutoff_where("so_far - words < missing").alias("above"),
    )
    candidates = tilts.rows.join(cutoffs, "origin", "left").selectExpr(
        "*", "posexplode(array(below, above)) AS (side, cut)"
    )
    return candidates.selectExpr(
        "origin",
        "side",
        "source_size",
        "target",
        "tilt",
        "cut.cutoff",
        "missing - coalesce(cut.so_far, 0) AS gap",
    )


def _select_best_rounding(
    candidates: DataFrame, fractional_words: DataFrame
) -> DataFrame:
    """Greedily refine each source's two rounding candidates and keep the one with the smaller gap.

    A long document at the cutoff can leave a small source outside the tolerance. In each pass, both
    candidates of such a source flip the rounding of the document that brings them closest to the target,
    preferably without overshooting. Only a few documents deviate from their sampling probabilities,
    and no gap increases.
    """
    tolerance_expr = f"{_ROUNDING_TOLERANCE} * target"
    off_target_expr = (
        f"improvable AND min(abs(gap)) OVER (PARTITION BY origin) > {tolerance_expr}"
    )

    def flag_off_target(df: DataFrame) -> tuple[Lookup, int]:
        df, metrics = observe(
            df.withColumn("is_off", F.expr(off_target_expr)), off="count_if(is_off)"
        )
        return Lookup.of(df), metrics.get["off"]

    state, n_off_target = flag_off_target(
        candidates.selectExpr(
            "*", "CAST(array() AS array<double>) AS flipped", "true AS improvable"
        )
    )
    if n_off_target:
        fractional_words = materialize(
            state.join(fractional_words, ["origin"])
            .where("is_off AND side = 0")
            .select(fractional_words.columns)
        )
    for _ in range(_MAX_FLIPS):
        if not n_off_target:
            break
        best_flips = (
            state.join(fractional_words, ["origin"])
            .selectExpr("*", f"gap + IF({_SHOULD_ROUND_UP}, words, -words) AS new_gap")
            .where(
                "is_off AND abs(new_gap) < abs(gap) AND NOT array_contains(flipped, priority)"
            )
            .groupBy("origin", "side")
            .agg(
                F.expr(
                    f"min(struct(words > abs(gap) + {tolerance_expr}, abs(new_gap), priority, new_gap)) AS flip"
                )
            )
        )
        updates = {
            "flipped": F.array_compact(
                F.array_append("flipped", F.col("flip.priority"))
            ),
            "gap": F.coalesce("flip.new_gap", "gap"),
            "improvable": F.isnotnull("flip"),
        }
        state, n_off_target = flag_off_target(
            state.rows.join(best_flips, ["origin", "side"], "left")
            .withColumns(updates)
            .drop("flip")
        )
    return first_per_key(state.rows, ["origin"], "abs(gap), side")


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture: each source's size, target, tilt and rounding parameters."""

    sources: Lookup
    max_copies: int

    def _with_copies(self, sizes: DataFrame) -> DataFrame:
        with_rate = self.sources.join(
            sizes.selectExpr("*", _SOURCE_KEY_EXPR), ["origin"]
        ).selectExpr("*", _sampling_rate_expr(self.max_copies))
        with_priority = with_rate.selectExpr("*", f"{_PRIORITY_EXPR} AS priority")
        return with_priority.selectExpr(
            "*", f"floor(rate) + IF({_SHOULD_ROUND_UP}, 1, 0) AS copies"
        )

    def plan(self, sizes: DataFrame) -> DataFrame:
        """Return the ``rate``, ``copies`` and sampled word count (``taken``) for each row of ``compute_document_sizes``."""
        return self._with_copies(sizes).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "rate",
            "copies",
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the resampled corpus with one row per copy. The zero-based ``copy`` index overwrites any column of that name."""
        planned = self._with_copies(
            documents.select(
                F.struct("*").alias("row"), "source", *_size_and_draw_columns()
            )
        )
        copy_col = temp_column_name()
        copy_indices_expr = f"slice(sequence(0, {self.max_copies}), 1, int(copies))"
        exploded = planned.selectExpr(
            "row.*", f"explode({copy_indices_expr}) AS {copy_col}"
        )
        return exploded.withColumn("copy", F.col(copy_col)).drop(copy_col)


def fit_mixture(sizes: DataFrame, targets: DataFrame, max_copies: int = 2) -> Mixture:
    """Fit sampling rates to the ``target`` word count of each ``source``, and round them to at most ``max_copies`` copies.

    Each source ends up within half a document of its target, and usually within 0.1%. Rows with the
    same id and text tie during rounding, so they get the same number of copies and count as one
    document for that bound. Draws are hash-based, so results are deterministic regardless of
    partitioning. Null ids are supported.

    Null is treated as a regular source. A source without a target contributes no words, and an
    unreachable target is capped at the source's maximum. A null or empty text has size 0 and is kept
    once; long texts are not truncated. Empty input returns an empty mixture.
    """
    word_counts = (
        sizes.selectExpr(_SOURCE_KEY_EXPR, "size")
        .groupBy("origin", "size")
        .agg(F.sum("size").alias("words"))
    )
    histogram = materialize(word_counts)
    tilts = _solve_dual(
        histogram, _initialize_tilts(histogram, targets, max_copies), max_copies
    )
    fractional_words = _sum_fractional_words(sizes, tilts, max_copies)
    best_rounding = _select_best_rounding(
        _build_rounding_candidates(tilts, fractional_words), fractional_words
    )
    sources = best_rounding.select(
        "origin", "source_size", "target", "tilt", "cutoff", "flipped"
    )
    return Mixture(Lookup.of(sources), max_copies)
