import json
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from hexloom.llm import token_alignment
from hexloom.llm.link_counts import ID_BITS, count_links
from hexloom.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER
from hexloom.llm.token_alignment import Aligner, align_tokens
from hexloom.llm.vocabularies import tokenizer_path
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    table,
    make_tokenizer_edge_cases,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    return tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER)


def expected_alignments(
    texts: list[str | None], tokenizer_paths: tuple[str, str]
) -> list[tuple]:
    return [
        (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
            tuple(b[-1] << ID_BITS | a[-1] for a, b in groups),
        )
        for groups in brute_force.align_token_groups(texts, *tokenizer_paths)
    ]


@pytest.mark.parametrize("known_bytes", [2**22, 500])
def test_per_word_alignment_matches_full_text_encoding(files, monkeypatch, known_bytes):
    monkeypatch.setattr(token_alignment, "_KNOWN_WORD_BYTES", known_bytes)
    aligner = Aligner(*(Path(path).read_bytes() for path in files))
    rng = random.Random(1)
    for texts in (
        [""],
        ["only ▁ unsound"],
        *(
            [*make_tokenizer_edge_cases(rng, 200), generate_text(rng, 900)]
            for _ in range(3)
        ),
    ):
        alignments, links = aligner.align(pa.array(texts))
        actual = [
            (*row.values(), tuple(doc_links))
            for row, doc_links in zip(alignments.to_pylist(), links.to_pylist())
        ]
        assert actual == expected_alignments(texts, files)


def test_aligns_edge_case_rows_independently(spark, files):
    documents = [*make_edge_case_documents(), (1, "the sign ▁ comes back as a space")]
    aligned_df = (
        align_tokens(with_conflicting_columns(table(spark, documents)), *files)
        .by_row()
        .where("`a.b` = 'extra'")
    )
    expected = expected_alignments([text for _, text in documents], files)
    assert expected[-1] == (0, 0, 0, "", ())
    assert_same_rows(
        aligned_df.select("doc_id", "n_a", "n_b", "n_groups", "groups", "n_links"),
        [
            (doc_id, *alignment[:4], len(alignment[4]))
            for (doc_id, _), alignment in zip(documents, expected)
        ],
    )


def test_invalid_utf8_produces_no_tokens(spark, files):
    # The input is deliberately invalid UTF-8.
    alignments = align_tokens(spark.sql("SELECT string(X'61ff62') AS text"), *files)
    assert alignments.by_row().select("n_a", "n_b").first() == (0, 0)


@pytest.mark.parametrize(("block_bytes", "fan_in"), [(2**20, 128), (2000, 3)])
def test_link_counts_match_brute_force_despite_executor_loss(
    spark, losses, block_bytes, fan_in
):
    rng = random.Random(2)
    pairs = (
        [(7, 7)] * 150
        + [(rng.randrange(6), rng.randrange(70)) for _ in range(300)]
        + [(2**31 - 1, 2**31 - 1)]
    )
    links = [rng.choices(pairs, k=rng.randrange(40)) for _ in range(90)]
    links += [[(1, 500), (2, 500)]] * 2 + [pairs * 3, []]
    doc_ids = [None, None, *range(len(links) - 4), 5, 5]
    rows = [
        (doc_id, json.dumps([b << ID_BITS | a for a, b in doc_links]))
        for doc_id, doc_links in zip(doc_ids, links)
    ]

    def parse_links(texts: pa.Array) -> tuple[pa.RecordBatch, pa.Array]:
        return pa.record_batch({"listed": texts}), pa.array(
            map(json.loads, texts.to_pylist()), pa.list_(pa.int64())
        )

    link_counts = count_links(
        with_conflicting_columns(table(spark, rows)),
        parse_links,
        "listed string",
        block_bytes,
        fan_in,
    )
    scores_df = (
        link_counts.by_row()
        .where("`a.b` = 'extra'")
        .select("doc_id", "n_links", "n_best", "count_sum")
    )
    assert_same_rows(
        scores_df,
        [
            (doc_id, *scores)
            for doc_id, scores in zip(doc_ids, brute_force.compute_link_scores(links))
        ],
    )
    expected_counts = Counter(link for doc_links in links for link in doc_links)
    max_counts = {b: count for (_, b), count in reversed(expected_counts.most_common())}
    assert_same_rows(
        link_counts.by_pair(),
        [
            (a, b, count, count == max_counts[b])
            for (a, b), count in expected_counts.items()
        ],
    )
    assert losses


@pytest.mark.parametrize("documents", [[], [(1, None)]])
def test_handles_corpus_without_links(spark, files, documents):
    scores_df = align_tokens(table(spark, documents), *files).by_row()
    expected = [(doc_id, "", 0, 0) for doc_id, _ in documents]
    assert_same_rows(
        scores_df.select("doc_id", "groups", "n_links", "count_sum"), expected
    )
