"""Tests that Python workers receive Arrow batches of at most a few MiB, regardless of partition size."""

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from hexloom.functions import arrow
from hexloom.operators.catalog import build_catalog
from hexloom.queries import all_queries
from tests.builders import (
    TOKEN_ENTRIES,
    TRANSFER,
    Tables,
    build_abi_json,
    address,
    event,
)
from tests.compare import assert_same_rows, arrow_to_tuples
from tests.model import Model

MAX_BATCH_BYTES = 5 * 2**20
ABI_READING_QUERIES = [
    "catalog_inputs",
    "decoded_events",
    "resume_interrupted_publish",
    "preview_view_changes",
    "skip_empty_contracts",
]


@pytest.fixture
def session(spark, monkeypatch) -> SparkSession:
    """Return a new session with one shuffle partition, in which an oversized document batch fails its task."""
    original_slices = arrow._slices

    def slice_with_size_check(documents):
        if documents.nbytes > MAX_BATCH_BYTES:
            raise MemoryError(f"a batch of {documents.nbytes} bytes")
        return original_slices(documents)

    monkeypatch.setattr(arrow, "_slices", slice_with_size_check)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


@pytest.mark.parametrize("name", ABI_READING_QUERIES)
def test_large_abis_are_sent_to_python_workers_in_small_batches(
    session, tmp_path, name
):
    tables = Tables()
    for token in map(address, range(40)):
        tables.register(token, build_abi_json(*TOKEN_ENTRIES).ljust(200_000))
        tables.log(token, TRANSFER.log(token, token, 1), copies=5)
    data_dir = tables.write(tmp_path)
    expected = list(getattr(Model(data_dir), name)())
    assert expected
    assert_same_rows(
        arrow_to_tuples(all_queries()[name](session, data_dir).toArrow()), expected
    )


def test_preserves_existing_session_batch_size_limit(session):
    session.conf.set(arrow.BATCH_BYTES_CONF, "32m")
    arrow.limit_arrow_batch_bytes(session.range(1))
    assert session.conf.get(arrow.BATCH_BYTES_CONF) == "32m"


def test_task_parses_and_hashes_abis_in_one_python_worker(spark, awkward, capsys):
    for df in (
        all_queries()["preview_view_changes"](spark, awkward.path),
        awkward.catalog,
    ):
        df.explain()
        assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_hashing_during_parsing_matches_hashing_after_parsing(awkward):
    catalog_dfs = [
        build_catalog(pairs_df).selectExpr("to_json(struct(*))")
        for pairs_df in (awkward.pairs, awkward.parsed)
    ]
    single_pass_rows, two_pass_rows = (
        catalog_df.collect() for catalog_df in catalog_dfs
    )
    assert single_pass_rows
    assert_same_rows(single_pass_rows, two_pass_rows)


def test_resumed_publish_has_at_most_one_python_eval_per_write(
    spark, awkward_dir, capsys, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    python_eval_counts = []

    def parquet_spy(writer, *args, **kwargs):
        writer._df.explain()
        python_eval_counts.append(capsys.readouterr().out.count("ArrowEvalPython"))
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr("hexloom.plans.parallel._MAX_JOBS_AT_ONCE", 1)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    all_queries()["resume_interrupted_publish"](spark, awkward_dir)
    assert max(python_eval_counts) == 1
