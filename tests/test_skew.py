"""Tests that skew-aware operators match their naive equivalents and split hot keys across tasks."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from hexloom.analytics import transfer_graph
from hexloom.operators.lookup import (
    BROADCAST_SETTING,
    MAX_HOT_KEYS_SETTING,
    HOT_KEY_SETTING,
    Lookup,
)
from hexloom.operators.ordering import (
    last_non_null_before,
    next_value,
    number_rows,
    running_sum,
    with_running_values,
)
from hexloom.operators.supersets import find_smallest_supersets
from hexloom.queries.markets import trace_minted_funds
from hexloom.queries.typed import unwrap_multicalls
from tests.awkward_chain import MULTICALL
from tests.builders import TRANSFER, Tables, address
from tests.compare import assert_same_rows, collect_rows
from tests.model import Model
from tests.model.analyses import ZERO_ADDRESS

NUM_ROWS = 6000


@pytest.fixture
def facts(spark, configure):
    """Return a DataFrame with key 0 in half of its rows, and disable partition coalescing and auto-broadcast joins."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    return spark.range(0, NUM_ROWS, 1, 12).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 50) AS key"
    )


def max_task_share_of_hot_key(df):
    partition_ids = [
        partition_id
        for key, partition_id, *_ in collect_rows(
            df.selectExpr("key", "spark_partition_id()", "*")
        )
        if key == 0
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, configure, facts, how):
    configure({BROADCAST_SETTING: "100", HOT_KEY_SETTING: "200"})
    facts = facts.union(spark.sql("SELECT id, NULL FROM range(300)"))
    names_df = spark.range(40).selectExpr(
        "nullif(id DIV 2, 19) AS key", "string(id) AS name"
    )
    joined_df = Lookup.of(names_df).join(facts, ["key"], how)
    assert_same_rows(joined_df, collect_rows(facts.join(names_df, "key", how)))
    assert how == "left_anti" or max_task_share_of_hot_key(joined_df) < 0.5


@pytest.mark.parametrize(("busiest_keys", "shuffled_joins"), [(3, 1), (30, 0)])
def test_hot_keys_are_joined_without_shuffle(
    spark, configure, facts, capsys, busiest_keys, shuffled_joins
):
    configure({BROADCAST_SETTING: "5000", MAX_HOT_KEYS_SETTING: str(busiest_keys)})
    names_df = spark.range(1000).selectExpr(
        "nullif(id DIV 2, 19) AS key", "string(id) AS name"
    )
    joined_df = Lookup.of(names_df).in_tiers(
        facts, "key", lambda df, lookup: lookup.join(df, ["key"], "left")
    )
    joined_df.explain()
    assert capsys.readouterr().out.count("SortMergeJoin") == shuffled_joins
    assert_same_rows(joined_df, collect_rows(facts.join(names_df, "key", "left")))
    assert max_task_share_of_hot_key(joined_df) < 0.1


def test_row_numbers_match_window_function(facts):
    global_df = number_rows(facts, ["key", F.desc("id")], "n")
    assert_same_rows(
        global_df,
        collect_rows(
            facts.selectExpr("*", "row_number() OVER (ORDER BY key, id DESC)")
        ),
    )
    per_key_df = number_rows(facts, ["id"], "n", within=["key"]).select("id", "n")
    assert_same_rows(
        per_key_df,
        collect_rows(
            facts.selectExpr("id", "row_number() OVER (PARTITION BY key ORDER BY id)")
        ),
    )


def test_duplicate_rows_are_numbered_across_multiple_tasks(facts):
    numbered_df = number_rows(facts.select("key"), ["key"], "n")
    assert sorted(n for key, n in collect_rows(numbered_df) if key == 0) == list(
        range(1, NUM_ROWS // 2 + 1)
    )
    assert max_task_share_of_hot_key(numbered_df) < 0.5


def test_running_values_match_window_functions(facts):
    facts = facts.selectExpr("*", "IF(id IN (10, 11, 4000), id, NULL) AS mark")
    actual_df = with_running_values(
        facts,
        ["key"],
        ["id"],
        a=running_sum("id"),
        b=last_non_null_before("mark"),
        c=next_value("id"),
    )
    window = "PARTITION BY key ORDER BY id"
    expected_df = facts.selectExpr(
        "*",
        f"sum(id) OVER ({window})",
        f"max(mark) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"lead(id) OVER ({window})",
    )
    assert_same_rows(actual_df, collect_rows(expected_df))
    assert max_task_share_of_hot_key(actual_df) < 0.7


def test_finds_smallest_supersets_beyond_initial_candidates(spark):
    rng = random.Random(0)
    candidate_sets = {
        f"offer {n:03}": set(rng.sample("abcdefghijkl", rng.choice([3, 4, 4, 5, 11])))
        for n in range(600)
    }
    query_sets = {
        f"want {n}": set(rng.sample("abcdefghijklz", rng.randint(1, 12)))
        for n in range(200)
    }

    def to_membership_df(sets):
        return spark.createDataFrame(
            [(owner, item) for owner in sets for item in sets[owner]], ["owner", "item"]
        )

    def find_expected_superset(items):
        return min(
            (
                (len(candidate), owner)
                for owner, candidate in candidate_sets.items()
                if items <= candidate
            ),
            default=(None, None),
        )

    expected = [
        (owner, len(items), *reversed(find_expected_superset(items)))
        for owner, items in query_sets.items()
    ]
    assert_same_rows(
        find_smallest_supersets(
            to_membership_df(query_sets), to_membership_df(candidate_sets)
        ),
        expected,
    )


@pytest.mark.parametrize("edges_per_task", [1, 100_000])
def test_connected_components_of_long_path_and_star(spark, configure, edges_per_task):
    configure({HOT_KEY_SETTING: str(edges_per_task)})
    path_df = spark.range(1000, 1500).selectExpr(
        "concat('p', id) AS source", "concat('p', id + 1) AS target"
    )
    star_df = spark.range(1000, 4000).selectExpr("concat('s', id)", "'the hub'")
    components_df = transfer_graph.connected_components(path_df.union(star_df))
    sizes_df = components_df.groupBy("component", "component_size").count()
    assert_same_rows(sizes_df, [("p1000", 501, 501), ("s1000", 3001, 3001)])


def test_traces_minted_funds_through_long_path_and_sparse_random_graph(spark, tmp_path):
    rng, tables = random.Random(0), Tables()
    wallets = [ZERO_ADDRESS, *map(address, range(700))]
    for block, (sender, recipient) in enumerate(pairwise(wallets)):
        tables.log(
            address("relayed"),
            TRANSFER.log(sender, recipient, 1),
            block if block != 600 else 0,
        )
    for index in range(1, 600):
        sender = (
            wallets[max(index - rng.randint(1, 4), 0)] if index % 25 else ZERO_ADDRESS
        )
        recipient = wallets[index + rng.choice([0, 0, 0, 1, 2])]
        tables.log(
            address("random"),
            TRANSFER.log(sender, recipient, 1),
            index + rng.choice([0, 0, 0, 0, 0, 9]),
        )
    data_dir = tables.write(tmp_path)
    assert_same_rows(
        trace_minted_funds(spark, data_dir), Model(data_dir).trace_minted_funds()
    )


def test_tracing_long_path_with_parallel_edges_has_bounded_job_count(spark, tmp_path):
    tables = Tables()
    for block, (sender, recipient) in enumerate(
        pairwise([ZERO_ADDRESS, *map(address, range(1000))])
    ):
        for delay in (0, 3):
            tables.log(
                address("token"), TRANSFER.log(sender, recipient, 1), 2 * block + delay
            )
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    expected = [
        (address("token"), address(hops), hops, 2 * hops) for hops in range(1000)
    ]
    assert_same_rows(trace_minted_funds(spark, tables.write(tmp_path)), expected)
    assert scheduler.numTotalJobs() - jobs_before < 200


def test_unwraps_wide_nested_multicall_in_one_pass(spark, tmp_path):
    tables = Tables()
    tables.transaction(
        "wide", address("router"), MULTICALL.call([MULTICALL.call(["0x01"])] * 8000)
    )
    leaf_calls_df = unwrap_multicalls(spark, tables.write(tmp_path))
    assert (
        len(
            {
                file.rpartition("/")[0]
                for file in leaf_calls_df.inputFiles()
                if "/scratch-" in file
            }
        )
        == 1
    )
    assert_same_rows(
        leaf_calls_df.select("call_path", "payload"),
        [(f"{index}.0", "0x01") for index in range(8000)],
    )


def test_sharding_a_hub_does_not_change_page_rank(spark, monkeypatch):
    edges_df = spark.range(1, 60).selectExpr(
        "stack(2, 'hub', string(id), string(id), IF(id % 3 = 0, 'hub', '7'))"
    )
    edges_df = edges_df.toDF("source", "target")
    unsharded_ranks = collect_rows(transfer_graph.page_rank(edges_df, iterations=3))
    monkeypatch.setattr(transfer_graph, "_EDGES_PER_SHARD", 10)
    assert_same_rows(transfer_graph.page_rank(edges_df, iterations=3), unsharded_ranks)
    assert sum(score for _, score, _, _ in unsharded_ranks) == pytest.approx(1)
