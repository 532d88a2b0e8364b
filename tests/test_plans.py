"""Test the physical plan properties that determine job scalability."""

import re

import pytest

from hexloom.analytics.standards import FILL_ORDER, TRANSFER
from hexloom.operators.calls import call_table, decode_calls, reconcile_calls
from hexloom.operators.definition import EVENT, FUNCTION
from hexloom.operators.events import decode_events, event_table, route_logs
from hexloom.operators.lookup import BROADCAST_SETTING, HOT_KEY_SETTING, Lookup
from hexloom.operators.manifest import build_manifest
from hexloom.operators.routing import compute_manifest_and_routes, build_routes
from hexloom.operators.selection import Selection, log_counts
from hexloom.operators.typed_views import describe_view_columns, find_compatible_views
from hexloom.queries import all_queries
from hexloom.queries.common import BUSIEST_TOKEN, DataFolder, new_publication
from hexloom.sources.history import ROW_GROUP_SIZE_SETTING, ContractHistory
from hexloom.sources.raw import LOGS
from tests.compare import assert_same_rows


@pytest.fixture
def plan_of(spark, sample_dir, configure, capsys):
    """Return a function that captures the physical plan of a DataFrame or a named query."""
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    def explain(df_or_name):
        (
            all_queries()[df_or_name](spark, sample_dir)
            if isinstance(df_or_name, str)
            else df_or_name
        ).explain()
        return capsys.readouterr().out

    return explain


def get_pushed_filters(plan):
    return re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", plan)


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def test_event_view_uses_single_scan_with_pushed_filters(spark, sample_dir, plan_of):
    view_df = event_table(DataFolder(spark, sample_dir).logs, TRANSFER, BUSIEST_TOKEN)
    plan = plan_of(view_df.where("evt_block_number > 5"))
    (pushed_filters,) = get_pushed_filters(plan)
    assert all(
        predicate in pushed_filters
        for predicate in [
            "StringStartsWith(topics",
            "EqualTo(address",
            "GreaterThan(block_number",
        ]
    )
    assert "Python" not in plan and not count_shuffles(plan)


def test_function_view_shuffles_once_and_decodes_nested_types_natively(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        call_table(DataFolder(spark, sample_dir).calls, FILL_ORDER, BUSIEST_TOKEN)
    )
    assert (
        sum(
            "StringStartsWith(input" in filters and "EqualTo(to_address" in filters
            for filters in get_pushed_filters(plan)
        )
        == 2
    )
    assert "Python" not in plan and count_shuffles(plan) == 1
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_calls_are_reconciled_with_one_shuffle_and_one_sort(plan_of):
    plan = plan_of("one_call_per_transaction")
    assert (plan.count("FileScan"), count_shuffles(plan), plan.count("- Sort ")) == (
        2,
        1,
        1,
    )


def test_calls_in_skewed_block_are_partitioned_by_input_with_same_result(
    awkward, plan_of, configure
):
    null_block_df = awkward.calls.selectExpr(
        "* EXCEPT (txn_block_number)", "bigint(NULL) AS txn_block_number"
    )
    calls_df = awkward.calls.unionByName(null_block_df)
    expected = reconcile_calls(calls_df).collect()
    configure({HOT_KEY_SETTING: "4"})
    assert_same_rows(reconcile_calls(calls_df), expected)
    assert re.search(
        r"Exchange hashpartitioning\(.*input#", plan_of(reconcile_calls(calls_df))
    )


@pytest.mark.parametrize("name", ["token_daily_activity", "top_token_holders"])
def test_reports_reuse_decoded_rows_across_branches(plan_of, name):
    assert "chain_logs" not in plan_of(name)


def test_bulk_decoding_scans_logs_once_without_shuffle(plan_of):
    plan = plan_of("decoded_events")
    assert (
        plan.count("FileScan"),
        plan.count("ArrowEvalPython"),
        count_shuffles(plan),
    ) == (1, 1, 0)
    assert "loaded_at" not in plan


def test_small_manifest_pushes_contract_filter_down_to_scans(
    spark, sample_dir, plan_of
):
    data = DataFolder(spark, sample_dir)
    manifest_df = build_manifest(
        data.registry, data.logs, Selection(addresses=[BUSIEST_TOKEN])
    )
    plan = plan_of(decode_calls(data.calls, build_routes(manifest_df, FUNCTION)))
    assert sum(BUSIEST_TOKEN in filters for filters in get_pushed_filters(plan)) == 2


def test_history_scan_for_1000_contracts_skips_most_rows(
    spark, empty_dir, tmp_path, configure
):
    configure({ROW_GROUP_SIZE_SETTING: "500"})
    # Skewed data: 20 contracts account for most logs, and the other 20,000 have one log each.
    logs_df = spark.range(420_000).selectExpr(
        "concat('0x', sha1(string(IF(id < 20000, id, -id % 20 - 1)))) AS address"
    )
    logs_df = logs_df.selectExpr("*", "'0x' AS topics")
    chain = DataFolder(spark, empty_dir).chain
    chain = chain._replace(
        logs=LOGS.conform(logs_df.unionByName(chain.logs, allowMissingColumns=True))
    )
    contracts_df = spark.range(1000).selectExpr(
        "concat('0x', sha1(string(id))) AS contract_address", "'0x' AS sig_hash"
    )
    history = ContractHistory(spark, str(tmp_path), chain).of(contracts_df)

    configure({"spark.sql.adaptive.enabled": "false"})
    routed_df = route_logs(history.logs, Lookup.of(contracts_df))
    assert len(routed_df.collect()) == 1000
    scan = routed_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 420_000 // 10


def test_manifest_over_broadcast_limit_uses_salted_join(plan_of, configure):
    configure({BROADCAST_SETTING: "1000"})
    assert re.search(
        r"SortMergeJoin \[contract_address\S*, sig_hash\S*, _salt",
        plan_of("decoded_events"),
    )


def test_routes_are_broadcast_when_under_limit_without_layouts(
    spark, sample_dir, plan_of, configure
):
    data = DataFolder(spark, sample_dir)
    routes = build_routes(data.manifest, EVENT)
    configure({BROADCAST_SETTING: str(routes.size * 4 // 5)})
    plan = plan_of(decode_events(data.logs, routes))
    assert (
        plan.count("FileScan"),
        plan.count("BroadcastHashJoin"),
        count_shuffles(plan),
    ) == (1, 2, 0)


def test_bulk_decoding_pushes_block_range_down_to_scans(spark, sample_dir, plan_of):
    data = DataFolder(spark, sample_dir)
    events_df = decode_events(
        data.logs, build_routes(data.manifest, EVENT), blocks=range(5, 9)
    )
    calls_df = decode_calls(
        data.calls, build_routes(data.manifest, FUNCTION), blocks=range(5, 9)
    )
    pushed_filters = get_pushed_filters(plan_of(events_df) + plan_of(calls_df))
    assert (
        sum("LessThanOrEqual(block_number,8)" in filters for filters in pushed_filters)
        == 3
    )


def test_views_without_arrays_or_tuples_decode_without_python_udfs(
    spark, sample_dir, plan_of
):
    data = DataFolder(spark, sample_dir)
    decoded_df = decode_events(
        data.logs, build_routes(find_compatible_views(data.manifest, TRANSFER), EVENT)
    )
    plan = plan_of(decoded_df.where("evt_block_number > 5"))
    assert (
        "Python" not in plan
        and "GreaterThan(block_number,5)" in get_pushed_filters(plan)[0]
    )


def test_describe_view_columns_scans_manifest_once(spark, sample_dir, plan_of):
    manifest_df = new_publication(
        spark, DataFolder(spark, sample_dir).manifest
    ).manifest.read()
    plan = plan_of(describe_view_columns(manifest_df))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 0)


def test_selection_prunes_log_columns_to_address(spark, sample_dir, plan_of):
    assert "ReadSchema: struct<address:string>" in plan_of(
        log_counts(DataFolder(spark, sample_dir).logs)
    )


def test_selection_filters_abis_before_single_shuffle(plan_of):
    plan = plan_of("select_contracts")
    assert count_shuffles(plan) == 1 and plan.index("- Exchange ") < plan.index(
        "BroadcastHashJoin"
    )


def test_outcome_filter_does_not_parse_abis_twice(plan_of):
    assert plan_of("skip_empty_contracts").count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "name",
    [
        "event_view",
        "token_balance_history",
        "token_daily_activity",
        "top_token_holders",
        "unwrap_multicalls",
    ],
)
def test_plan_has_no_python_udf_single_partition_or_cross_join(plan_of, name):
    assert not re.search(
        "Python|SinglePartition|CartesianProduct|NestedLoop", plan_of(name)
    )


def test_routes_computed_with_manifest_match_build_routes_rows_and_size(awkward):
    views, routes = compute_manifest_and_routes(awkward.manifest, [EVENT, FUNCTION])
    assert views.rows.columns == awkward.manifest.columns
    for kind, actual in routes.items():
        expected = build_routes(views.rows, kind)
        assert actual.size == expected.size > 0
        assert_same_rows(
            *(
                lookup.rows.selectExpr("to_json(struct(*))").collect()
                for lookup in (actual, expected)
            )
        )
