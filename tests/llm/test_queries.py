"""Test the built-in corpus queries against brute-force implementations on the sample tables."""

import hashlib
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hexloom.llm import queries
from hexloom.llm.vocabularies import tokenizer_path
from tests.compare import assert_same_rows, arrow_to_tuples
from tests.llm import brute_force


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.fixture(scope="module")
def folder(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.001"))


def read_documents(folder: str) -> list[tuple]:
    return arrow_to_tuples(
        pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    )


@pytest.fixture(scope="module")
def documents(folder) -> list[tuple]:
    return read_documents(folder)


def test_secret_report(spark, sample_dir):
    rules = {
        "assign": (
            r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }

    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, min_length)) in enumerate(rules.items())
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        )
        serialized_spans = ",".join(span for _, _, span in spans)
        return (
            doc_id,
            *map(serialized_spans.count, rules),
            sha256(serialized_spans),
            serialized_spans,
        )

    expected = [
        build_expected_row(*document) for document in read_documents(sample_dir)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.secret_report(spark, sample_dir), expected)


def test_quality_report(spark, folder, documents):
    metrics = [
        (doc_id, *brute_force.compute_quality_metrics(text))
        for doc_id, text in documents
    ]
    report_df = queries.quality_report(spark, folder)
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in metrics]
    assert_same_rows(report_df.select(report_df.columns[:7]), expected)
    assert report_df.where("base_failed AND kept").isEmpty()


def test_mixing_plan(spark, sample_dir):
    rows = arrow_to_tuples(
        pq.read_table(
            f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "source"]
        )
    )
    sizes = {row[0]: len(brute_force.split_words(row[1])) for row in rows}
    sources = {row[0]: row[2] for row in rows}
    totals = {
        source: sum(sizes[doc_id] for doc_id in sizes if sources[doc_id] == source)
        for source in sorted(set(sources.values()))
    }
    targets = brute_force.compute_mixing_targets(totals)

    plan = (
        queries.mixing_plan(spark, sample_dir)
        .select("doc_id", "size", "source_size", "target", "taken")
        .collect()
    )
    assert_same_rows(
        [row[:4] for row in plan],
        [
            (doc_id, sizes[doc_id], totals[sources[doc_id]], targets[sources[doc_id]])
            for doc_id in sizes
        ],
    )
    assert all(0 <= row.taken <= 2 * row.size for row in plan)
    for source, target in targets.items():
        assert sum(
            row.taken for row in plan if sources[row.doc_id] == source
        ) == pytest.approx(target, rel=0.01)


def test_url_verdicts(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    pages = arrow_to_tuples(
        pq.read_table(f"{sample_dir}/pages.parquet", columns=["page_id", "url"])
    )
    rule_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict)"
    )
    assert_same_rows(
        rule_verdicts_df,
        [(page_id, *brute_force.match_url_rule(url)) for page_id, url in pages],
    )
    assert_same_rows(verdicts_df.select("verdict").distinct(), [("allow",), ("block",)])


def test_url_verdicts_generalize_from_training_labels_to_held_out_pages(
    spark, sample_dir
):
    pages_df = queries.read_table(spark, sample_dir, "pages").selectExpr(
        "page_id", "url", "url LIKE '%/es/%' AS blocked"
    )
    verdicts_df = queries.url_verdicts(
        spark, sample_dir, pages_df.where("page_id % 2 = 0")
    ).join(pages_df, "page_id")
    held_out_by_label = verdicts_df.where("page_id % 2 = 1 AND rule IS NULL").groupBy(
        "blocked"
    )
    recalls = held_out_by_label.agg(
        F.expr("avg(int((verdict = 'block') = blocked))")
    ).collect()
    assert len(recalls) == 2 and all(recall > 0.9 for _, recall in recalls)


def test_language_scores(spark, folder, documents):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in documents
    }
    counts = brute_force.NgramCounts(
        [text for doc_id, text in documents if not held_out[doc_id]], order=1
    )
    expected = [
        (doc_id, held_out[doc_id], *counts.base(text)) for doc_id, text in documents
    ]
    assert_same_rows(
        queries.language_scores(spark, folder).drop("score", "perplexity"), expected
    )


def test_contamination_report(spark, folder, documents):
    items = arrow_to_tuples(pq.read_table(f"{folder}/benchmark.parquet"))

    def build_expected_row(doc_id: int, text: str) -> tuple:
        matches = brute_force.find_maximal_matches(text, items, 10)
        matched_positions = {
            start + i for start, length, _ in matches for i in range(length)
        }
        item_ids = sorted({item_id for _, _, item_id in matches})
        max_length = max((length for _, length, _ in matches), default=0)
        return (
            doc_id,
            len(brute_force.split_normalized_words(text)),
            len(matched_positions),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(matched_positions),
            max_length,
        )

    expected = [build_expected_row(*document) for document in documents]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.contamination_report(spark, folder), expected)


def test_near_duplicate_groups_tolerates_executor_loss(
    spark, folder, documents, losses
):
    assert_same_rows(
        queries.near_duplicate_groups(spark, folder),
        brute_force.find_near_duplicate_groups(documents),
    )
    assert losses


def test_repeated_passage_report_tolerates_executor_loss(
    spark, folder, documents, losses
):
    results = (
        brute_force.remove_repeated_spans([text for _, text in documents], window)
        for window in (400, 200)
    )
    sizes = [len(text.encode()) for _, text in documents]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
            size - len(unflagged_bytes),
            bool(flagged_spans),
        )
        for (doc_id, _), size, (spans, retained_bytes), (
            flagged_spans,
            unflagged_bytes,
        ) in zip(documents, sizes, *results)
    ]
    assert_same_rows(queries.repeated_passage_report(spark, folder), expected)
    assert losses


def test_token_report(spark, folder, documents):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    counts = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in documents
    ]
    assert_same_rows(
        queries.token_report(spark, folder), [(*row, row[-1] > 1024) for row in counts]
    )


def test_alignment_report(spark, folder, documents):
    tokenizer_paths = map(
        tokenizer_path, (queries.BYTE_TOKENIZER, queries.PIECE_TOKENIZER)
    )
    alignments = brute_force.align_token_groups(
        [text for _, text in documents], *tokenizer_paths
    )
    scores = brute_force.compute_link_scores(
        [[(a[-1], b[-1]) for a, b in groups] for groups in alignments]
    )

    def build_expected_row(document: tuple, groups: list[tuple], score: tuple) -> tuple:
        serialized_groups = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        return (
            document[0],
            *token_counts,
            len(groups),
            *score,
            serialized_groups and sha256(serialized_groups),
        )

    assert_same_rows(
        queries.alignment_report(spark, folder),
        map(build_expected_row, documents, alignments, scores),
    )


def test_divergence_report(spark, folder):
    rows = arrow_to_tuples(
        pq.read_table(f"{folder}/documents.parquet", columns=["text", "lang", "source"])
    )
    assert_same_rows(
        queries.divergence_report(spark, folder),
        brute_force.compute_source_divergences(rows),
    )


def test_divergence_report_matches_reference_sql(spark, sample_dir):
    report_df = queries.divergence_report(spark, sample_dir)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.SOURCE_DIVERGENCE_SQL)
        assert report_df.columns == expected.columns
        assert_same_rows(report_df, expected.fetchall())


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.mixing_plan])
def test_url_and_mixing_queries_avoid_python_udfs_and_shuffles(
    spark, folder, capsys, query
):
    query(spark, folder).explain()
    assert not re.search("Python|Arrow|- Exchange ", capsys.readouterr().out)
