import random

import pytest

from hexloom.llm import quality_rules
from hexloom.llm.quality_rules import MINIMAL, PROSE, RULES, Policy
from hexloom.llm.queries import quality_report, read_table
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def make_failing_texts_by_rule() -> dict[str, str]:
    """Map each rule to a deliberately corrupted text that fails only that rule."""
    rng = random.Random(1)
    return {
        "too_short": generate_text(rng, 19),
        "repeated_windows": f"{generate_text(rng, 30)} " * 2,
        "odd_word_length": " ".join(
            word * 6 for word in generate_text(rng, 40).split()
        ),
        "many_symbols": generate_text(rng, 40).replace(" ", "# "),
        "few_alphabetic_words": " ".join(
            f"{generate_text(rng, 1)} {1000 + i}" for i in range(30)
        ),
        "shouting": generate_text(rng, 40).upper(),
        "repeated_lines": "\nread more\n".join(
            generate_text(rng, 10) for _ in range(6)
        ),
        "small_vocabulary": " ".join(
            rng.choices(generate_text(rng, 12).split(), k=300)
        ),
        "bullet_list": "\n".join(f"- {generate_text(rng, 9)}" for _ in range(8)),
        "cut_off_lines": "...\n".join(generate_text(rng, 9) for _ in range(8)),
    }


def test_metrics_match_brute_force(spark):
    rng = random.Random(2)
    fragments = ["a", "a", "b|", " ", " ", " ", "\n", "\r\n", "a b c d "]
    documents = make_edge_case_documents() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(200)
    ]
    documents += [(1000 + n, "a " * n) for n in (7, 8, 9, 50_000)]
    metrics_df = quality_rules.evaluate_rules(
        with_conflicting_columns(table(spark, documents))
    )
    expected = [
        (doc_id, "extra", *brute_force.compute_quality_metrics(text))
        for doc_id, text in documents
    ]
    assert_same_rows(metrics_df.select("doc_id", "words", *METRIC_COLUMNS), expected)


def test_rules_set_distinct_bits_and_policies_use_only_stored_metrics(spark, tmp_path):
    texts = [
        *make_failing_texts_by_rule().values(),
        generate_text(random.Random(3), 20),
        "## ##",
    ]
    metrics_df = quality_rules.write_quality_metrics(
        table(spark, enumerate(texts)), str(tmp_path / "ledger")
    )
    assert "text" not in metrics_df.columns
    failure_masks = [row.failure_bits for row in metrics_df.orderBy("doc_id").collect()]
    assert failure_masks[:-1] == [
        1 << list(RULES).index(rule) for rule in make_failing_texts_by_rule()
    ] + [0]

    ablations = {
        row[:2]: row
        for row in quality_rules.compute_rule_ablations(
            metrics_df, [MINIMAL, PROSE]
        ).collect()
    }
    for policy in MINIMAL, PROSE:
        n_kept = quality_rules.apply_policy(metrics_df, policy).where("kept").count()
        for rule in policy.rules:
            ablated_policy = Policy("trial", tuple(set(policy.rules) - {rule}))
            assert ablations[policy.version, rule].n_kept == n_kept
            assert (
                ablations[policy.version, rule].n_regained
                == sum(not mask & ablated_policy.mask for mask in failure_masks)
                - n_kept
            )
    assert (
        ablations["prose-1", "too_short"].n_failing,
        ablations["prose-1", "too_short"].words_regained,
    ) == (2, 19)


def test_filter_preserves_passing_rows_and_schema(spark):
    documents_df = with_conflicting_columns(
        table(
            spark,
            make_edge_case_documents()
            + list(enumerate(make_failing_texts_by_rule().values())),
        )
    )
    filtered_df = quality_rules.filter_low_quality(documents_df)
    assert filtered_df.dtypes == documents_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id"), [(-7,), (-7,), (-8,), (-8,), (None,), (-9,)]
    )


def test_empty_input_returns_no_rows(spark):
    metrics_df = quality_rules.evaluate_rules(table(spark, []))
    assert (
        metrics_df.isEmpty()
        and quality_rules.compute_rule_ablations(metrics_df).isEmpty()
    )


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="too_long"):
        Policy("trial", ("too_long",))


def test_filter_decisions_agree_with_quality_labels(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    report_df = (
        quality_report(spark, sample_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        report_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
