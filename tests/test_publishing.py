"""Tests for publications: opening views, idempotent reruns and failure recovery."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from hexloom.functions.time import IS_LATE
from hexloom.operators.definition import EVENT, FUNCTION
from hexloom.operators.lookup import Lookup
from hexloom.operators.manifest import MANIFEST_COLUMNS, build_manifest
from hexloom.operators.routing import build_routes
from hexloom.operators.selection import Selection
from hexloom.operators.typed_views import quote_identifier
from hexloom.plans.forks import retract_calls
from hexloom.plans.incremental import (
    DailyEvents,
    merge_action,
    merge_calls,
    merge_events,
    update,
)
from hexloom.plans.publication import HAS_RETIRED_ROWS, Publication
from hexloom.plans.publishing import (
    RangePublisher,
    publish,
    publish_contracts,
    purge_retired_rows,
    republish,
)
from hexloom.queries import typed
from hexloom.queries.common import DataFolder
from hexloom.sources.history import BUCKETS_SETTING
from hexloom.sources.raw import REGISTRY
from hexloom.sources.workspace import checkpoint
from tests.awkward_chain import LAB
from tests.builders import (
    TRANSFER,
    TRANSFER_CALL,
    Tables,
    build_abi_json,
    address,
    block_at_day,
    day_start,
    event,
)
from tests.compare import assert_same_rows, collect_rows
from tests.faults import stopping_before_commit
from tests.model.chain import TOKEN


@pytest.fixture(scope="module")
def manifest(awkward):
    return checkpoint(awkward.manifest)


@pytest.fixture(scope="module")
def published(spark, awkward, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("published"))
    publish_contracts(Publication(spark, output_dir), awkward.registry, awkward.chain)
    return Publication(spark, output_dir)


def assert_publication_complete(publication, model):
    assert_same_rows(publication.decoded(EVENT), model.publish_event_tables())
    assert_same_rows(publication.decoded(FUNCTION), model.publish_call_tables())


@pytest.mark.parametrize(
    ("query", "suffix"),
    [(typed.event_view, "evt_Transfer"), (typed.function_view, "fn_transfer")],
)
def test_view_over_raw_tables_is_registered_and_in_chain_order(
    spark, awkward_dir, query, suffix
):
    ordered_df = query(spark, awkward_dir).orderBy("row_position").drop("row_position")
    assert collect_rows(
        spark.sql(f"SELECT * FROM ns_{TOKEN}_{suffix}")
    ) == collect_rows(ordered_df)


def test_publish_records_totals_and_rejects(published, awkward_model):
    outcomes = [outcome for _, _, outcome, _, _ in awkward_model.produce_dry_run()]
    rejected_count = len(outcomes) - outcomes.count("planned")
    invalid_count = outcomes.count("invalid")
    totals = {
        "selected_abis": len(outcomes),
        "rejected_abis": rejected_count,
        "views": len(awkward_model.manifest),
    }
    assert published.manifest.notes == totals
    conflict_count = len(list(awkward_model.view_name_conflicts()))
    stage_counts = [
        ("validate", invalid_count),
        ("plan", rejected_count - invalid_count),
        ("manifest", conflict_count),
    ]
    assert_same_rows(published.rejects.read().groupBy("stage").count(), stage_counts)


def test_publish_is_idempotent(published, awkward, awkward_model, manifest):
    publish(published, awkward.chain, manifest)
    assert_publication_complete(published, awkward_model)


@pytest.fixture(params=["stored", "live"])
def views(request, published, awkward):
    return (
        published.stored_views()
        if request.param == "stored"
        else published.live_views(awkward.chain)
    )


def test_views_support_dollar_signs_and_columns_differing_only_in_case(
    published, views
):
    view_name = f"ns_{LAB}_evt_Nested$"
    view_df = views.open(view_name)
    columns_df = (
        published.column_list()
        .where(F.col("view_name") == view_name)
        .orderBy("column_position")
    )
    assert [data_type for _, data_type in view_df.dtypes] == [
        row.column_type for row in columns_df.collect()
    ]
    values_df = view_df.where("inp_arg2 = -1").selectExpr(
        "inp_rows[0]._1", "inp_Rows_3"
    )
    assert collect_rows(values_df) == [(" a ", [[True, False]])]
    with pytest.raises(KeyError):
        views.open("no such view")


def test_registers_and_unregisters_contract_views(spark, views, awkward_model):
    view_count = sum(view.address == LAB for view in awkward_model.manifest)
    assert views.register(LAB) == view_count
    rows = awkward_model.published_events + awkward_model.published_calls
    for view_name in (f"ns_{LAB}_evt_Nested$", f"ns_{LAB}_fn_fillOrder"):
        assert spark.table(quote_identifier(view_name)).count() == sum(
            row.view.view_name == view_name for row in rows
        )
    assert [views.unregister(LAB) for _ in range(2)] == [view_count, 0]


def test_restart_skips_completed_ranges(
    spark, awkward, awkward_model, manifest, tmp_path
):
    publication = Publication(spark, str(tmp_path))
    publication.manifest.overwrite(manifest)
    publisher = RangePublisher(publication, awkward.chain)
    first_range, *remaining_ranges = publisher.pending_ranges()
    publisher.write([first_range])
    publisher.record([first_range])
    completed_dirs = {
        *publication.events.folders_in_use(),
        *publication.calls.folders_in_use(),
    }
    with stopping_before_commit("calls"):
        publisher.run(ranges_per_step=1)

    publication = Publication(spark, str(tmp_path))
    restarted_publisher = RangePublisher(publication, awkward.chain)
    assert restarted_publisher.pending_ranges() == remaining_ranges
    restarted_publisher.run(ranges_per_step=3)
    assert completed_dirs < {
        *publication.events.folders_in_use(),
        *publication.calls.folders_in_use(),
    }
    assert_publication_complete(publication, awkward_model)


def test_resumed_republish_matches_fresh_publication(
    spark, awkward, awkward_model, manifest, tmp_path
):
    old_manifest = build_manifest(
        awkward.registry.where(F.col("loaded_at") < day_start(21)), awkward.logs
    )
    publish(Publication(spark, str(tmp_path)), awkward.chain, old_manifest)
    with stopping_before_commit("calls"):
        republish(Publication(spark, str(tmp_path)), awkward.chain, manifest)
    publication = Publication(spark, str(tmp_path))
    republish(publication, awkward.chain, manifest)
    assert_publication_complete(publication, awkward_model)

    dirs_before = publication.events.folders_in_use()
    republish(publication, awkward.chain, manifest)
    assert publication.events.folders_in_use() == dirs_before


def test_merge_events_is_resumable_and_idempotent(
    spark, awkward, awkward_model, tmp_path
):
    def run_merge(until=None):
        publication = Publication(spark, str(tmp_path))
        merge_events(publication, awkward.registry, awkward.logs, until)
        return publication

    run_merge(day_start(21))
    with stopping_before_commit("manifest"):
        run_merge(day_start(25))
    merged = run_merge()
    assert_same_rows(merged.decoded(EVENT), set(awkward_model.publish_event_tables()))
    assert_same_rows(run_merge().events.read(), collect_rows(merged.events.read()))


def test_update_backfills_calls_for_new_and_changed_views(
    spark, awkward, awkward_model, tmp_path
):
    def run_update(until=None):
        publication = Publication(spark, str(tmp_path))
        registry_df = (
            awkward.registry.where(F.col("loaded_at") < until)
            if until
            else awkward.registry
        )
        update(publication, registry_df, awkward.chain, until)
        return publication

    run_update(day_start(3))
    with stopping_before_commit("merged_call_views"):
        run_update()
    updated = run_update()
    assert_same_rows(updated.decoded(EVENT), set(awkward_model.publish_event_tables()))
    assert_same_rows(updated.decoded(FUNCTION), awkward_model.publish_call_tables())
    assert_same_rows(updated.column_list(), awkward_model.register_typed_views())


def test_update_backfills_calls_for_newly_active_contract(spark, tmp_path):
    tables = Tables()
    tables.register(TOKEN, build_abi_json(TRANSFER, TRANSFER_CALL))
    tables.transaction("early", TOKEN, TRANSFER_CALL.call(LAB, 1), block_at_day(1))
    tables.log(TOKEN, TRANSFER.log(LAB, LAB, 1), block_at_day(9), copies=5)
    data = DataFolder(spark, tables.write(tmp_path / "raw"))
    publication = Publication(spark, str(tmp_path / "decoded"))
    for until, call_count in [(day_start(5), 0), (None, 1)]:
        update(publication, data.registry, data.chain, until)
        assert publication.decoded(FUNCTION).count() == call_count


def test_incremental_merge_works_after_bulk_publish(
    spark, awkward, awkward_model, manifest, tmp_path
):
    publication = Publication(spark, str(tmp_path))
    publish(publication, awkward.chain, manifest)
    merge_events(publication, awkward.registry, awkward.logs)
    merge_calls(publication, awkward.transactions, awkward.traces)
    assert_same_rows(
        publication.decoded(EVENT), set(awkward_model.publish_event_tables())
    )
    assert_same_rows(publication.decoded(FUNCTION), awkward_model.publish_call_tables())


def test_merge_calls_rewrites_only_ranges_with_new_data(
    spark, awkward, awkward_model, manifest, tmp_path
):
    publication = Publication(spark, str(tmp_path))
    publication.manifest.overwrite(manifest)
    merge_calls(publication, awkward.transactions, awkward.traces, until=day_start(40))
    dirs_before = set(publication.calls.folders_in_use())
    second_run = merge_calls(publication, awkward.transactions, awkward.traces)
    dirs_after = set(publication.calls.folders_in_use())
    assert dirs_before & dirs_after and dirs_before != dirs_after
    merge_calls(publication, awkward.transactions, awkward.traces)
    assert_same_rows(publication.decoded(FUNCTION), awkward_model.publish_call_tables())
    assert_same_rows(
        publication.calls.read().selectExpr(merge_action(second_run)).distinct(),
        [("kept",)],
    )


def test_backfill_overwrites_only_requested_dates(spark, awkward, manifest, tmp_path):
    events = DailyEvents(spark, str(tmp_path), build_routes(manifest, EVENT))
    events.store(awkward.logs.where(f"NOT {IS_LATE}"))
    dirs_before = set(events.table.folders_in_use())
    date_range = date(2024, 3, 11), date(2024, 3, 12)
    events.backfill(awkward.logs, *date_range)
    assert len(dirs_before - set(events.table.folders_in_use())) == 2
    first_backfill_rows = collect_rows(events.table.read())
    events.backfill(awkward.logs, *date_range)
    assert_same_rows(events.table.read(), first_backfill_rows)
    events.backfill(awkward.logs.limit(0), *date_range)
    assert events.table.read().where(F.col("block_date").between(*date_range)).isEmpty()


@pytest.fixture(scope="module")
def coins(spark, tmp_path_factory):
    """Create eight active contracts, each with events and a call in two block ranges."""
    tables = Tables()
    for coin in map(address, range(8)):
        tables.register(coin, build_abi_json(TRANSFER, TRANSFER_CALL))
        for day in (1, 20):
            tables.log(coin, TRANSFER.log(LAB, LAB, 1), block_at_day(day), copies=5)
            tables.transaction(
                (coin, day), coin, TRANSFER_CALL.call(LAB, 1), block_at_day(day)
            )
    return DataFolder(spark, tables.write(tmp_path_factory.mktemp("coins")))


def test_replacing_views_appends_only_their_rows_until_purge(spark, coins, tmp_path):
    publication = Publication(spark, str(tmp_path))
    selection = Selection(addresses=list(map(address, range(4))))
    publish_contracts(publication, coins.registry, coins.chain)
    tables = (
        publication.events,
        publication.calls,
        publication.columns,
        publication.manifest,
    )
    snapshots = [
        (table.read().count(), set(table.folders_in_use())) for table in tables
    ]
    report_rows = collect_rows(publication.report())
    column_rows = collect_rows(publication.column_list())

    publish_contracts(publication, coins.registry, coins.chain, selection)
    for table, (count, dirs_before) in zip(tables, snapshots):
        assert dirs_before < set(table.folders_in_use())
        assert (
            spark.read.parquet(*set(table.folders_in_use()) - dirs_before).count()
            == count // 2
        )
    assert_same_rows(publication.report(), report_rows)
    assert_same_rows(publication.column_list(), column_rows)
    assert (
        publication.stored_views().open(f"ns_{address(0)}_evt_Transfer").count() == 10
    )

    assert [purge_retired_rows(publication) for _ in range(2)] == [
        sum(count // 2 for count, _ in snapshots[:3]),
        0,
    ]
    assert [table.read().count() for table in tables] == [
        count for count, _ in snapshots
    ]
    assert not publication.events.notes[HAS_RETIRED_ROWS]
    assert_same_rows(publication.report(), report_rows)


def test_single_contract_read_prunes_buckets(spark, coins, tmp_path):
    publication = Publication(spark, str(tmp_path))
    selection = Selection(addresses=[address(0)])
    publish_contracts(publication, coins.registry, coins.chain)
    view_df = publication.stored_views().open(f"ns_{address(0)}_evt_Transfer")
    assert len(view_df.inputFiles()) == 2 < len(publication.events.folders_in_use())
    matching_views_df = publication.views_named_like(
        Lookup.of(build_manifest(coins.registry, coins.logs, selection))
    )
    assert len(matching_views_df.inputFiles()) == 1 and not matching_views_df.isEmpty()


def make_registry_with_renamed_amount(spark, *other_entries):
    """Return a registry containing only the first coin, with its Transfer amount renamed to ``wad``."""
    renamed_event = event(
        "Transfer", "address indexed", "address indexed", "uint256 wad"
    )
    return spark.createDataFrame(
        [(address(0), build_abi_json(renamed_event, *other_entries), day_start(2))],
        REGISTRY.schema,
    )


def replace_first_coin_abi(coins, replacement_df):
    return coins.registry.where(F.col("contract_address") != address(0)).union(
        replacement_df
    )


def count_by_amount_name(publication):
    return (
        publication.decoded(EVENT)
        .groupBy(F.expr("json_object_keys(args_json)[2]"))
        .count()
    )


def count_rows_written(publication, operation) -> list[int]:
    """Run ``operation`` and return the row counts it writes to the manifest, columns and events tables."""
    tables = publication.manifest, publication.columns, publication.events
    dirs_before = {path for table in tables for path in table.folders_in_use()}
    operation()
    new_dirs_per_table = [set(table.folders_in_use()) - dirs_before for table in tables]
    return [
        publication.spark.read.schema("view_name string").parquet(*paths).count()
        for paths in new_dirs_per_table
    ]


def test_view_replacement_is_atomic(spark, coins, tmp_path):
    publication = Publication(spark, str(tmp_path))
    publish_contracts(publication, coins.registry, coins.chain)
    with stopping_before_commit("manifest"):
        publish_contracts(
            publication, make_registry_with_renamed_amount(spark), coins.chain
        )
    assert_same_rows(count_by_amount_name(publication), [("value", 80)])
    publish_contracts(
        publication, make_registry_with_renamed_amount(spark), coins.chain
    )
    assert_same_rows(count_by_amount_name(publication), [("value", 70), ("wad", 10)])


def test_views_copied_from_another_publication_can_be_replaced(spark, coins, tmp_path):
    source, target = (
        Publication(spark, str(tmp_path / name)) for name in ("original", "copy")
    )
    for _ in range(5):
        source.manifest.record()
    source.define(coins.manifest)
    publish(target, coins.chain, source.manifest.read())
    publish_contracts(target, make_registry_with_renamed_amount(spark), coins.chain)
    assert_same_rows(count_by_amount_name(target), [("value", 70), ("wad", 10)])


def test_update_writes_only_changed_definitions(spark, coins, tmp_path):
    publication = Publication(spark, str(tmp_path))
    update(publication, coins.registry, coins.chain)
    version = publication.manifest.version
    column_count = publication.column_list().count()
    assert count_rows_written(
        publication, lambda: update(publication, coins.registry, coins.chain)
    ) == [0, 0, 0]
    assert publication.manifest.version == version

    # Both of the contract's views come from a new ABI, but only the event decodes differently.
    registry_df = replace_first_coin_abi(
        coins, make_registry_with_renamed_amount(spark, TRANSFER_CALL)
    )
    assert count_rows_written(
        publication, lambda: update(publication, registry_df, coins.chain)
    ) == [2, 7, 2]
    assert_same_rows(count_by_amount_name(publication), [("value", 14), ("wad", 2)])
    assert_same_rows(publication.report().select("row_count"), [(2,)] * 16)
    column_counts_df = publication.column_list().selectExpr(
        "count(*)", "count_if(column_name = 'inp_wad')"
    )
    assert_same_rows(column_counts_df, [(column_count, 1)])


def test_republish_rewrites_only_manifest_bucket_of_removed_view(
    spark, coins, tmp_path
):
    publication = Publication(spark, str(tmp_path))
    publish(publication, coins.chain, coins.manifest)

    def republish_with(*other_entries):
        manifest = build_manifest(
            replace_first_coin_abi(
                coins, make_registry_with_renamed_amount(spark, *other_entries)
            ),
            coins.logs,
        )
        written_counts = count_rows_written(
            publication, lambda: republish(publication, coins.chain, manifest)
        )
        assert_same_rows(
            publication.manifest.read()[MANIFEST_COLUMNS],
            collect_rows(manifest[MANIFEST_COLUMNS]),
        )
        return written_counts

    assert republish_with(TRANSFER_CALL) == [2, 7, 10]
    view_count, *other_counts = republish_with()
    assert 0 < view_count < 15 and other_counts == [0, 0]
    assert_same_rows(count_by_amount_name(publication), [("value", 70), ("wad", 10)])
    assert publication.decoded(FUNCTION).count() == 14


def test_purge_skips_partitions_below_retired_row_threshold(
    spark, coins, configure, tmp_path
):
    configure({BUCKETS_SETTING: "1"})
    publication = Publication(spark, str(tmp_path))
    publish_contracts(publication, coins.registry, coins.chain)
    # Append seven more generations of the first coin's early events so they make up half of their block range.
    first_coin_df = publication.events.read([min(publication.events.partitions)]).where(
        F.col("contract_address") == address(0)
    )
    publication.events.append(
        first_coin_df.withColumn("generation", F.expr("explode(sequence(1L, 7L))")),
        **{HAS_RETIRED_ROWS: True},
    )
    publish_contracts(
        publication, make_registry_with_renamed_amount(spark), coins.chain
    )

    purged_counts = []
    assert count_rows_written(
        publication,
        lambda: purged_counts.append(purge_retired_rows(publication, min_share=0.5)),
    )[1:] == [0, 40]
    assert_same_rows(count_by_amount_name(publication), [("value", 70), ("wad", 10)])
    assert [*purged_counts, purge_retired_rows(publication)] == [40, 5 + 7]
    assert (
        publication.events.read().count() == 80
        and not publication.events.notes[HAS_RETIRED_ROWS]
    )


def test_update_after_selective_publish_reprocesses_only_selected_contracts(
    spark, coins, tmp_path
):
    publication = Publication(spark, str(tmp_path))
    first_run = update(publication, coins.registry, coins.chain, day_start(10))
    publish_contracts(
        publication, coins.registry, coins.chain, Selection(addresses=[address(0)])
    )
    update(publication, coins.registry, coins.chain)
    assert_same_rows(publication.report().select("row_count"), [(2,)] * 16)
    action_counts_df = (
        publication.current(publication.events)
        .groupBy(F.expr(merge_action(first_run)))
        .count()
    )
    assert_same_rows(action_counts_df, [("kept", 7), ("inserted", 9)])


def test_update_with_limit_keeps_other_contracts_and_namespaces_current(
    spark, coins, tmp_path
):
    publication = Publication(spark, str(tmp_path))
    update(publication, coins.registry, coins.chain, day_start(10))
    update(
        publication,
        coins.registry,
        coins.chain,
        selection=Selection(limit=1),
        namespace="trial",
    )
    assert_same_rows(publication.report().select("row_count"), [(2,)] * 18)


def test_retract_calls_is_resumable_and_idempotent(
    spark, awkward, awkward_model, manifest, tmp_path
):
    publication = Publication(spark, str(tmp_path))
    publish(publication, awkward.chain, manifest)
    with stopping_before_commit("calls"):
        retract_calls(publication, awkward.transactions)
    forked_count = sum(
        row[-1] == "retracted" for row in awkward_model.retract_forked_calls()
    )
    assert [retract_calls(publication, awkward.transactions) for _ in range(2)] == [
        forked_count,
        0,
    ]
    assert publication.retractions.read().count() == forked_count > 0
    assert (
        publication.decoded(FUNCTION).count()
        == len(awkward_model.published_calls) - forked_count
    )


@pytest.mark.parametrize("stop_at", ["manifest", "events"])
def test_rerun_completes_partially_committed_initial_publish(spark, tmp_path, stop_at):
    tables = Tables()
    tables.register(TOKEN, build_abi_json(TRANSFER, TRANSFER_CALL))
    tables.transaction("only", TOKEN, TRANSFER_CALL.call(LAB, 1), block_at_day(1))
    tables.log(TOKEN, TRANSFER.log(LAB, LAB, 1), block_at_day(1), copies=5)
    data = DataFolder(spark, tables.write(tmp_path / "raw"))
    output_dir = str(tmp_path / "decoded")
    with stopping_before_commit(stop_at):
        publish_contracts(Publication(spark, output_dir), data.registry, data.chain)
    publication = Publication(spark, output_dir)
    publish_contracts(publication, data.registry, data.chain)
    assert_same_rows(
        publication.report().select("kind", "row_count"), [(EVENT, 5), (FUNCTION, 1)]
    )
