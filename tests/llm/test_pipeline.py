import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from hexloom.llm import queries
from hexloom.llm.frames import materialize
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_input_tables(
    spark, data_dir, documents: list[tuple], benchmark_text: str
) -> str:
    rows = [
        (doc_id, text, None, "web" if doc_id else None, text and len(text) or None)
        for doc_id, text in documents
    ]
    with_conflicting_columns(table(spark, rows, SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, [(1, benchmark_text)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(7)
    clean_text, benchmark_text, other_text = (generate_text(rng, 200) for _ in range(3))
    # The password is fake.
    test_texts = [
        clean_text,
        apply_random_edits(rng, clean_text, 2),
        f"{generate_text(rng, 50)} {benchmark_text[:150]}",
        f"{other_text} password: correct-horse",
    ]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        make_edge_case_documents() + list(enumerate(test_texts, 1)),
        benchmark_text,
    )

    documents_df = input_df = queries.read_table(spark, data_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_df.dtypes
        documents_df = materialize(stage(spark, documents_df, data_dir))
        stage_outputs.append(documents_df.collect())
    filtered, deduplicated, decontaminated, redacted, mixed = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )
    assert filtered == Counter([-7, -7, -8, -8, None, -9, 1, 2, 3, 4])
    assert filtered - deduplicated == Counter([-7, 2])
    assert deduplicated - decontaminated == Counter([3]) and redacted == decontaminated
    assert [row.text for row in stage_outputs[3] if row.doc_id == 4] == [
        f"{other_text} [REDACTED ASSIGN]"
    ]
    assert all(row.n_chars == len(row.text) for row in stage_outputs[4])
    assert redacted < mixed <= redacted + redacted


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_preserve_null_and_empty_texts(spark, tmp_path, stage):
    blank_rows = [(1, None), (2, None), (3, ""), (4, "")]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        [*blank_rows, (5, generate_text(random.Random(1), 50))],
        "an item",
    )
    result_df = stage(spark, queries.read_table(spark, data_dir, "documents"), data_dir)
    assert set(blank_rows) < set(
        map(tuple, result_df.select("doc_id", "text").collect())
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], "an item")
    ).isEmpty()


@pytest.mark.parametrize(
    ("stage", "costly_step"),
    [
        (corpus_pipeline.filter_quality, "Generate"),
        (corpus_pipeline.decontaminate, "Python"),
    ],
)
def test_filters_scan_input_once_without_shuffle(
    spark, sample_dir, capsys, stage, costly_step
):
    stage(
        spark, queries.read_table(spark, sample_dir, "documents"), sample_dir
    ).explain()
    assert re.findall("Exchange|Generate|Python|FileScan", capsys.readouterr().out) == [
        costly_step,
        "FileScan",
    ]
