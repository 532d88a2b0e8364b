import json

import pytest

from hexloom.cli import main
from hexloom.plans.publication import Publication
from hexloom.queries import all_queries
from hexloom.sources.raw import CHAIN_TABLES
from tests.awkward_chain import POOL, build_edge_case_chain
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def hexloom(spark, capsys):
    def run_cli(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_produce_and_consume_match_direct_publish(
    spark, hexloom, awkward_dir, tmp_path
):
    common_args = ["--data", awkward_dir, "--namespace", "qa"]
    totals = hexloom(
        "publish",
        *common_args,
        "--output",
        tmp_path / "direct",
        "--contract-list",
        POOL,
    )
    report = hexloom(
        "produce",
        *common_args,
        "--output",
        tmp_path / "queued",
        "--contract-list",
        POOL,
    )
    hexloom("consume", "--data", awkward_dir, "--output", tmp_path / "queued")

    assert json.loads(totals)["views"] == json.loads(report)["view_count"] == 2
    direct, queued = (
        Publication(spark, str(tmp_path / name)) for name in ("direct", "queued")
    )
    assert_same_rows(queued.report(), collect_rows(direct.report()))
    assert "inp_reserve0" in hexloom(
        "view", f"qa_{POOL}_evt_Sync", "--output", tmp_path / "queued"
    )
    with pytest.raises(SystemExit, match="no view"):
        hexloom("view", f"ns_{POOL}_evt_Sync", "--output", tmp_path / "queued")


def test_update_defers_rows_after_cutoff_to_next_run(
    spark, hexloom, awkward_dir, tmp_path
):
    def run_update(*options):
        report = hexloom(
            "update",
            "--data",
            awkward_dir,
            "--output",
            tmp_path,
            "--contract-list",
            POOL,
            *options,
        )
        return (
            json.loads(report)["run"],
            Publication(spark, str(tmp_path)).events.read().count(),
        )

    (first_run, initial_count), (second_run, total_count) = (
        run_update("--until", "2024-03-03"),
        run_update(),
    )
    assert (first_run, second_run) == (1, 2) and 0 < initial_count < total_count


def test_lists_queries_and_saves_results(
    spark, hexloom, awkward_dir, awkward_model, tmp_path
):
    assert len(hexloom("queries").splitlines()) == len(all_queries())
    hexloom(
        "query", "drop_dry_run", "--data", awkward_dir, "--save", tmp_path / "result"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")), awkward_model.drop_dry_run()
    )


def test_live_job_ingests_queue_and_chain_landing_directories(
    spark, hexloom, awkward_dir, tmp_path
):
    output_args = ["--output", tmp_path / "decoded"]
    for table in CHAIN_TABLES:
        build_edge_case_chain().land(table, tmp_path / table.path("landing"))
    for _ in range(2):
        hexloom("produce", "--data", awkward_dir, *output_args, "--contract-list", POOL)
        hexloom("live", "--data", tmp_path / "landing", *output_args)

    publication = Publication(spark, str(output_args[1]))
    visible_count = publication.all_rows().count()
    assert visible_count and json.loads(hexloom("purge", *output_args)) == {
        "purged": visible_count + publication.column_list().count()
    }
