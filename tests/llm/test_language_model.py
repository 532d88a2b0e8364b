import random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexloom.llm import language_model
from hexloom.llm.language_model import fit_weights, score_texts
from tests.compare import assert_same_rows
from tests.llm.brute_force import NgramCounts
from tests.llm.corpora import make_edge_case_documents, table, with_conflicting_columns


def generate_markov_text(rng: random.Random) -> str:
    """Generate synthetic text in which each word is usually determined by the previous word."""
    word_ids = [rng.randrange(50)]
    for _ in range(rng.randrange(60)):
        word_ids.append(
            (7 * word_ids[-1] + 1) % 50 if rng.random() < 0.8 else rng.randrange(500)
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_brute_force_and_outperform_unigrams_on_held_out_text(
    spark, order
):
    rng, weights = random.Random(0), []
    documents = make_edge_case_documents() + [
        (n, generate_markov_text(rng)) for n in range(400)
    ]

    def fit_and_record_weights(*args) -> np.ndarray:
        weights.append(fit_weights(*args))
        return weights[-1]

    with patch.object(language_model, "fit_weights", fit_and_record_weights):
        documents_df = with_conflicting_columns(table(spark, documents))
        scores = score_texts(
            documents_df, F.col("doc_id") % 3 != 0, order, block_bytes=5000
        ).collect()

    counts = NgramCounts(
        [text for doc_id, text in documents if (doc_id or 0) % 3], order
    )
    expected = [
        (doc_id, not (doc_id or 0) % 3, *counts.base(text), counts.score(text, weights))
        for doc_id, text in documents
    ]
    for row, expected_row in zip(
        *(sorted(rows, key=lambda row: str(row[:4])) for rows in (scores, expected)),
        strict=True,
    ):
        assert row[:5] == expected_row[:5] and row[5:7] == pytest.approx(
            expected_row[5:], rel=1e-9
        )
    held_out = [row for row in scores if row.held_out and (row.doc_id or 0) > 0]
    assert sum(row.score for row in held_out) > 0.75 * sum(
        row.base_score for row in held_out
    )


def test_splits_skewed_shard_without_changing_scores(spark):
    rng = random.Random(1)
    answer_shard = language_model._answer_shard
    documents_df = table(
        spark,
        [(0, None), *((n, f"the w{rng.randrange(9)} w{n}") for n in range(1, 60))],
    )

    def answer_shard_with_size_check(requests):
        if len(requests) > 20:
            raise AssertionError("a crowded shard reached one task")
        return answer_shard(requests)

    expected = score_texts(
        documents_df, F.col("doc_id") % 5 != 0, block_bytes=1
    ).collect()
    with patch.object(language_model, "_answer_shard", answer_shard_with_size_check):
        assert_same_rows(
            score_texts(
                documents_df,
                F.col("doc_id") % 5 != 0,
                block_bytes=1,
                requests_per_task=20,
            ),
            expected,
        )
    assert_same_rows(
        score_texts(
            documents_df, F.col("doc_id") % 5 != 0, block_bytes=1, requests_per_task=1
        ),
        expected,
    )


def test_expectation_maximisation_finds_maximum_likelihood_weight_per_bucket():
    buckets = np.array([0, 1, 1, 1, 2, 2])
    ratios = np.array([0, 0, 0.5, 8, 0, 100])
    counts = np.array([9000, 5000, 2000, 3000, 1000, 9000])
    weights = fit_weights(buckets, ratios, counts)
    grid = np.linspace(0.001, 0.999, 999)[:, None]
    for bucket in 1, 2:
        log_likelihoods = (
            counts * (buckets == bucket) * np.log(grid * ratios + 1 - grid)
        ).sum(axis=1)
        assert weights[bucket] == pytest.approx(
            grid[log_likelihoods.argmax(), 0], abs=0.002
        )
    assert weights[0] == 0 and weights[1] < weights[3] < weights[2]


def test_scores_are_zero_without_training_data(spark):
    (row,) = score_texts(table(spark, [(1, "a b")]), F.lit(False)).collect()
    assert tuple(row) == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)


def test_empty_input_returns_no_rows(spark):
    assert score_texts(table(spark, []), F.lit(True)).isEmpty()
