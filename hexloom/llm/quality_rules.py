"""Rule-based quality filtering using a bitmask of failed rules per document.

Scanning text is the expensive part, so it happens once: metrics are computed for every document, and
each failed rule sets one bit. A policy is just a mask over those bits, so a policy change can be
evaluated by counting bit patterns. Everything uses built-in SQL functions, and no text is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.functions.text import let
from hexloom.llm.frames import WORD_PATTERN, temp_column_name, with_struct_fields
from hexloom.sources.workspace import PARQUET_OPTIONS

WINDOW_WORDS = 8

# Failure condition per rule. A rule's position is its bit index in stored metrics, so only append new rules.
RULES = {
    "too_short": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_alphabetic_words": "100 * n_letterless_words > 30 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "repeated_lines": "n_dup_lines > 1 AND 100 * n_dup_lines > 30 * n_lines",
    "small_vocabulary": "n_distinct_words < 2 * sqrt(n_words)",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is dropped if it fails any of them."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(f"unknown rules: {', '.join(sorted(unknown))}")

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum(1 << bit for bit, rule in enumerate(RULES) if rule in self.rules)

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document with these failure bits passes the policy."""
        return failure_bits.bitwiseAND(self.mask) == 0


MINIMAL = Policy("minimal-1", ("too_short", "repeated_windows"))
PROSE = Policy("prose-1", tuple(RULES)[:10])


def _count_words_in_repeated_windows(words: str) -> str:
    """Build SQL that counts the words covered by any window that occurs more than once.

    A distinct-hash check rules out most texts. For the rest, sorting makes duplicate windows adjacent.
    """
    starts = f"sequence(0, size({words}) - {WINDOW_WORDS})"
    window = ", ".join(f"{words}[i + {offset}]" for offset in range(WINDOW_WORDS))
    repeated_starts = let(
        "sorted",
        f"sort_array(transform({starts}, i -> named_struct('phrase', concat_ws(' ', {window}), 'start', i)))",
        "filter(sorted, (one, i) -> one.phrase IN (get(sorted, i - 1).phrase, get(sorted, i + 1).phrase)).start",
    )
    newly_covered = f"transform(found, (start, i) -> least({WINDOW_WORDS}, start - get(found, i - 1)))"
    return f"""CASE
        WHEN size({words}) <= {WINDOW_WORDS} THEN 0
        WHEN size(array_distinct(transform({starts}, i -> xxhash64({window})))) > size({words}) - {WINDOW_WORDS} THEN 0
        ELSE {let("found", f"sort_array({repeated_starts})", f"aggregate({newly_covered}, 0, (sum, more) -> sum + more)")}
    END"""


_METRIC_EXPRS = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": "regexp_count(body, '[#*$%&|<>]')",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _count_words_in_repeated_windows("words"),
    "n_lines": "size(lines)",
    "n_distinct_words": "size(array_distinct(words))",
    "n_letterless_words": r"regexp_count(concat(' ', body), r'\s[^\s\p{L}]++(?!\S)')",
    "n_capitals": r"regexp_count(body, r'\p{Lu}')",
    "n_bullet_lines": "size(filter(lines, line -> left(ltrim(line), 2) IN ('- ', '* ', '• ')))",
    "n_ellipsis_lines": "size(filter(lines, line -> endswith(line, '...') OR endswith(line, '…')))",
}


def _quality_metrics_struct() -> Column:
    """Build a struct column of the text's quality metrics and ``failure_bits``."""
    metric_fields = ", ".join(
        f"'{name}', bigint({expr})" for name, expr in _METRIC_EXPRS.items()
    )
    metrics_sql = let(
        "lines",
        r"filter(split(body, '\n'), line -> line RLIKE r'\S')",
        f"named_struct({metric_fields})",
    )
    metrics_sql = let(
        "words", f"regexp_extract_all(body, r'{WORD_PATTERN}', 0)", metrics_sql
    )
    metrics_sql = let("body", "coalesce(text, '')", metrics_sql)

    bitmask_sql = " + ".join(
        f"IF({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(RULES.values())
    )
    for name in _METRIC_EXPRS:
        bitmask_sql = let(name, f"measured.{name}", bitmask_sql)
    output_fields = ", ".join(f"'{name}', measured.{name}" for name in _METRIC_EXPRS)
    struct_sql = let(
        "measured",
        metrics_sql,
        f"named_struct({output_fields}, 'failure_bits', {bitmask_sql})",
    )
    # A generator is evaluated once, whereas a projection would be inlined into every filter on its result.
    return F.explode(F.array(F.expr(struct_sql)))


def evaluate_rules(documents: DataFrame) -> DataFrame:
    """Add quality metrics for each full text, and ``failure_bits`` with one bit per rule in ``RULES``.

    Words are delimited by ASCII whitespace, and blank lines are ignored. A null or empty text has
    all-zero metrics and fails ``too_short``. Rows are evaluated independently, so null ids, duplicate ids
    and duplicate rows are preserved, and empty input gives empty output. A text of n words takes
    O(n log n) time at worst. Existing columns with the same names as the outputs are overwritten.
    """
    return with_struct_fields(documents, _quality_metrics_struct())


def write_quality_metrics(documents: DataFrame, path: str) -> DataFrame:
    """Write each row's ``doc_id``, metrics and failure bits to a new Parquet directory, and read them back."""
    metrics = evaluate_rules(documents.select("doc_id", "text")).drop("text")
    metrics.write.options(**PARQUET_OPTIONS).parquet(path)
    return documents.sparkSession.read.schema(metrics.schema).parquet(path)


def apply_policy(metrics: DataFrame, policy: Policy = PROSE) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it, without reading any text."""
    return metrics.withColumns(
        {
            "kept": policy.keeps(F.col("failure_bits")),
            "policy_version": F.lit(policy.version),
        }
    )


def filter_low_quality(documents: DataFrame, policy: Policy = PROSE) -> DataFrame:
    """Return the rows that pass the policy, unchanged, in a single scan and without storing metrics."""
    metrics_col = temp_column_name()
    return (
        documents.withColumn(metrics_col, _quality_metrics_struct())
        .where(policy.keeps(F.col(metrics_col).failure_bits))
        .drop(metrics_col)
    )


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = (PROSE,)
) -> DataFrame:
    """Compute the effect of removing each rule from each policy. Empty input gives no rows.

    ``n_failing`` documents fail the rule. Without it, the policy would keep ``n_regained`` documents
    (``words_regained`` words) in addition to the current ``n_kept``. ``implied_bits`` marks the
    other rules that all of the failing documents also fail, which make this rule redundant.
    """
    bitmask_counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(policy.mask).alias("mask"),
            F.lit(rule).alias("rule"),
            F.lit(1 << list(RULES).index(rule)).alias("bit"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    return (
        bitmask_counts.select("*", F.inline(F.array(*policy_rules)))
        .groupBy("policy_version", "rule")
        .agg(
            F.expr("sum(IF(failure_bits & mask = 0, documents, 0)) AS n_kept"),
            F.expr("sum(IF(failure_bits & bit != 0, documents, 0)) AS n_failing"),
            F.expr("sum(IF(failure_bits & mask = bit, documents, 0)) AS n_regained"),
            F.expr("sum(IF(failure_bits & mask = bit, words, 0)) AS words_regained"),
            F.expr(
                "coalesce(bit_and(failure_bits & mask & ~bit) FILTER (WHERE failure_bits & bit != 0), 0)"
            ).alias("implied_bits"),
        )
    )
