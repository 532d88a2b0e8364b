import random

import pytest

from hexloom.llm.chosen_path import ForestConfig
from hexloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def make_near_duplicate_clusters() -> list[tuple]:
    """Build a corpus with many variants of one text, a chain of edits, texts sharing a passage, and exact duplicates."""
    rng = random.Random(1)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 80)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = (
        [apply_random_edits(rng, original, rng.randrange(1, 6)) for _ in range(150)]
        + edit_chain
        + [original.upper()] * 50
    )
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(8, 40))}" for _ in range(120)
    ]
    rng.shuffle(texts)
    return make_edge_case_documents() + list(enumerate(texts)) + [(None, original)]


@pytest.mark.parametrize(
    "forest",
    [ForestConfig(), ForestConfig(recall=0.9999, tile_size=4, depth=2)],
    ids=["roots", "deep"],
)
def test_groups_match_brute_force(spark, forest):
    groups_df = find_near_duplicates(
        with_conflicting_columns(table(spark, make_near_duplicate_clusters())),
        forest=forest,
    )
    assert_same_rows(
        groups_df,
        brute_force.find_near_duplicate_groups(make_near_duplicate_clusters()),
    )


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    def make_text(pair_id: int, n_shingles: int) -> str:
        return " ".join(f"p{pair_id}w{i}" for i in range(n_shingles + 4))

    at_threshold = [
        make_text(pair_id, size) for pair_id in range(1000) for size in (30, 40)
    ]
    below_threshold = [
        make_text(pair_id, size) for pair_id in range(1000, 1200) for size in (74, 99)
    ]
    duplicates = (
        find_near_duplicates(table(spark, enumerate(at_threshold + below_threshold)))
        .where("NOT kept")
        .collect()
    )
    assert all(
        row.component_id == row.doc_id - 1 and row.doc_id < len(at_threshold)
        for row in duplicates
    )
    assert len(duplicates) >= 999


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rng = random.Random(2)
    text = generate_text(rng, 200)
    duplicates = [
        (5, text),
        (5, text),
        (5, text.replace(" ", "\n")),
        (None, text),
        (9, apply_random_edits(rng, text, 1)),
    ]
    rows = make_edge_case_documents() + duplicates
    documents_df = with_conflicting_columns(table(spark, rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (-1, -2, -3, -5, -6, -7, -8, -8, None, None, -9, 5)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).isEmpty()


def test_higher_recall_requires_more_trees():
    assert (
        ForestConfig(recall=0.9).trees
        < ForestConfig().trees
        < ForestConfig(recall=0.99999).trees
    )
    assert ForestConfig(threshold=1).trees == 1
