import math
import random
from collections import Counter, defaultdict

import pytest

from hexloom.llm import mixing
from hexloom.llm.queries import build_standard_mixture
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_documents, table, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(
        ["web", "Books", "code", "é", None, "tiny"], [40, 15, 10, 20, 10, 0.5], k=900
    )
    regular_rows = [
        (n, "word " * int(rng.lognormvariate(4, 1.2)), source)
        for n, source in enumerate(sources)
    ]
    return (
        regular_rows
        + [(*row, "web") for row in make_edge_case_documents()]
        + [(1000, None, "blank")]
    )


@pytest.fixture(scope="module")
def fitted(spark, rows):
    sizes_df = mixing.compute_document_sizes(
        with_conflicting_columns(table(spark, rows, SCHEMA))
    )
    mixture = build_standard_mixture(sizes_df)
    return mixture, mixture.plan(sizes_df).collect()


def expected_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(brute_force.split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        if not (
            capped_sources := [
                source
                for source in weights
                if weights[source] * scale > 2 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_sources_reach_targets_with_exponentially_tilted_rates(rows, fitted):
    rows_by_source = defaultdict(list)
    for row in fitted[1]:
        rows_by_source[row.source].append(row)
    sizes = [(doc_id, len(brute_force.split_words(text))) for doc_id, text, _ in rows]
    assert_same_rows([row[:2] for row in fitted[1]], sizes)
    for source, target in expected_targets(rows).items():
        source_rows = rows_by_source[source]
        assert source_rows[0].target == pytest.approx(target) and source_rows[
            0
        ].source_size == sum(row.size for row in source_rows)
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-5
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.copies in (math.floor(row.rate), math.ceil(row.rate))
            and row.copies <= 2
            for row in source_rows
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and 1e-100 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_apply_replicates_rows_according_to_plan(spark, rows, fitted):
    documents_df = with_conflicting_columns(table(spark, rows, SCHEMA))
    mixed_df = fitted[0].apply(documents_df)
    assert mixed_df.dtypes == [*documents_df.dtypes, ("copy", "int")]
    assert_same_rows(
        mixed_df.select("doc_id", "copy"),
        [(row.doc_id, n) for row in fitted[1] for n in range(row.copies)],
    )


def test_plan_is_independent_of_row_order_and_join_strategy(
    spark, rows, fitted, configure
):
    configure({"spark.hexloom.broadcastBytes": "0", "spark.hexloom.hotKeyRows": "50"})
    sizes_df = mixing.compute_document_sizes(table(spark, rows[::-1], SCHEMA))
    rerun_df = build_standard_mixture(sizes_df).plan(sizes_df)
    assert_same_rows(
        rerun_df.select("doc_id", "taken"),
        [(row.doc_id, row.taken) for row in fitted[1]],
    )


def test_short_documents_offset_rounding_error_from_long_documents(spark):
    rng = random.Random(1)
    lengths = [rng.randint(2000, 3000) for _ in range(36)] + [
        rng.randint(1, 600) for _ in range(360)
    ]
    documents = [
        (n, "word " * length, f"source {n % 12}") for n, length in enumerate(lengths)
    ]
    sizes_df = mixing.compute_document_sizes(table(spark, documents, SCHEMA))
    sampled_totals = (
        build_standard_mixture(sizes_df)
        .plan(sizes_df)
        .groupBy("source")
        .sum("taken")
        .collect()
    )
    assert dict(sampled_totals) == pytest.approx(expected_targets(documents), rel=0.005)


def test_missing_and_unreachable_targets(spark):
    documents_df = table(
        spark, [(1, "a b", "unlisted"), (2, "a", "dear"), (3, "a b c", "dear")], SCHEMA
    )
    sizes_df = mixing.compute_document_sizes(documents_df)
    mixture = mixing.fit_mixture(
        sizes_df,
        table(spark, [("dear", 99.0)], "source string, target double"),
        max_copies=3,
    )
    assert_same_rows(
        mixture.plan(sizes_df).select("doc_id", "taken"), [(1, 0), (2, 3), (3, 9)]
    )


def test_empty_input_returns_empty_plan(spark):
    sizes_df = mixing.compute_document_sizes(table(spark, [], SCHEMA))
    assert build_standard_mixture(sizes_df).plan(sizes_df).isEmpty()
