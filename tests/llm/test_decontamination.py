import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hexloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    build_suffix_array,
)
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_is_sorted(symbols):
    symbols = [*symbols, 3]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("block_bytes", [2**20, 400])
def test_find_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(0)

    def generate_binary_vocab_text(n_words: int) -> str:
        return " ".join(rng.choices(["x", "Y"], [4, 1], k=n_words))

    passage = generate_text(rng, 60)
    items = [(n, generate_binary_vocab_text(rng.randrange(8, 40))) for n in range(8)]
    items += [
        (20, passage),
        (20, passage),
        (21, "ONE!"),
        (None, "x " * 30),
        (22, None),
        (23, "?"),
        (24, "É İ"),
    ]
    documents = make_edge_case_documents() + [
        (n, generate_binary_vocab_text(rng.randrange(50))) for n in range(60)
    ]
    documents += [
        (100, f"so {passage.replace(' ', ', ')} on"),
        (101, " ".join(passage.split()[:9])),
        (102, "x " * 300),
    ]

    documents_df = with_conflicting_columns(table(spark, documents))
    actual = find_contamination(
        documents_df,
        with_conflicting_columns(table(spark, items, BENCHMARK_SCHEMA)),
        10,
        block_bytes,
    ).collect()
    assert_same_rows([row[:2] for row in actual], documents)
    item_words = {
        "" if item_id is None else str(item_id): brute_force.split_normalized_words(
            text
        )
        for item_id, text in items
    }
    for row in actual:
        expected, doc_words = brute_force.find_maximal_matches(
            row.text, items, 10
        ), brute_force.split_normalized_words(row.text)
        assert [match[:3] for match in row.matches] == expected
        assert row.n_hit == len(
            {start + i for start, length, _ in expected for i in range(length)}
        )
        assert (row.n_words, row.contaminated) == (len(doc_words), bool(expected))
        for start, length, item_id, item_start in row.matches:
            assert (
                doc_words[start : start + length]
                == item_words[item_id][item_start : item_start + length]
            )


def test_match_ends_at_first_mismatch_despite_polynomial_hash_collisions(spark):
    def make_colliding_text(letters: str) -> str:
        thue_morse = " ".join(f"{letters[i.bit_count() % 2]} m{i}" for i in range(1024))
        return " ".join(
            [*(f"h{n}" for n in range(16)), thue_morse, *(f"t{n}" for n in range(2100))]
        )

    result_df = find_contamination(
        table(spark, [(1, make_colliding_text("ab"))]),
        table(spark, [(1, make_colliding_text("ba"))], BENCHMARK_SCHEMA),
    )
    assert result_df.first().n_hit == 16 + 1 + 2100


def test_drops_only_contaminated_documents(spark):
    documents_df = with_conflicting_columns(table(spark, make_edge_case_documents()))
    clean_df = drop_contaminated(
        documents_df, table(spark, [(1, "one")], BENCHMARK_SCHEMA)
    )
    assert clean_df.dtypes == documents_df.dtypes
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row in make_edge_case_documents() if row[0] not in (-4, -5)],
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        table(spark, []), table(spark, [(1, "a")], BENCHMARK_SCHEMA)
    ).isEmpty()
    result_df = find_contamination(
        table(spark, [(1, "a b"), (2, None)]), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert_same_rows(
        result_df.select("n_words", "n_hit", "contaminated"),
        [(2, 0, False), (0, 0, False)],
    )
