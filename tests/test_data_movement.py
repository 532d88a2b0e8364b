"""Check that data shuffled, broadcast or sent to Python workers stays bounded as jobs scale."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.analytics.minted_funds import reach_of_mints
from hexloom.analytics.standards import ZERO_ADDRESS
from hexloom.analytics.transfer_graph import connected_components
from hexloom.functions.arrow import map_documents
from hexloom.operators.calls import decode_calls
from hexloom.operators.definition import FUNCTION
from hexloom.operators.generations import carry_over_generations
from hexloom.operators.lookup import SMALL_TABLE_SETTING, Lookup
from hexloom.operators.manifest import build_manifest_from_pairs
from hexloom.operators.routing import compute_manifest_and_routes, build_routes
from hexloom.plans.publication import KINDS, Publication
from hexloom.plans.publishing import create_or_replace, purge_retired_rows
from hexloom.queries.common import DataFolder
from hexloom.sources.stored import StoredTable
from tests.builders import (
    TOKEN_ENTRIES,
    TRANSFER,
    TRANSFER_CALL,
    Tables,
    build_abi_json,
    address,
)
from tests.compare import assert_same_rows

TOKENS = [address(f"token {i}") for i in range(4)]


@pytest.fixture
def tokens(spark, tmp_path) -> DataFolder:
    """Create four tokens with five views each: one with an event, one with a call and three empty."""
    builder = Tables()
    for token in TOKENS:
        builder.register(token, build_abi_json(*TOKEN_ENTRIES))
        builder.log(token, TRANSFER.log(token, token, 1))
        builder.transaction(token, token, TRANSFER_CALL.call(token, 1))
    return DataFolder(spark, builder.write(tmp_path / "raw"))


@pytest.fixture
def publication(spark, tokens, tmp_path) -> Publication:
    """Publish the views for all tokens, then replace the first token's views."""
    publication = Publication(spark, str(tmp_path / "stored"))
    for pairs_df in (
        tokens.pairs,
        tokens.pairs.where(F.col("contract_address") == TOKENS[0]),
    ):
        create_or_replace(
            publication,
            tokens.chain,
            *compute_manifest_and_routes(build_manifest_from_pairs(pairs_df), KINDS),
        )
    return publication


@pytest.fixture
def broadcasts(configure, monkeypatch) -> list[DataFrame]:
    """Set the small-table threshold to zero and record every DataFrame subsequently passed to F.broadcast."""
    broadcast_dfs = []
    original_broadcast = F.broadcast
    configure({SMALL_TABLE_SETTING: "0"})
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    return broadcast_dfs


def max_table_row_count(dfs: list[DataFrame], column: str) -> int:
    """Return the largest row count among the DataFrames that contain the column, or 0 if none do."""
    return max((df.count() for df in dfs if column in df.columns), default=0)


def test_replaced_views_are_counted_once_and_calls_are_read_without_shuffle(
    publication, capsys
):
    publication.calls.read().explain()
    assert "Exchange" not in capsys.readouterr().out
    assert publication.calls.read().count() == len(TOKENS) + 1
    assert [publication.row_count(kind) for kind in KINDS] == [len(TOKENS)] * 2


def test_read_still_deduplicates_after_appending_new_keys(spark, tmp_path):
    for key, is_new in (1, True), (2, True), (1, False), (3, True):
        table = StoredTable(spark, str(tmp_path), merge=lambda df: df.distinct())
        table.append(spark.range(key, key + 1), has_new_keys=is_new)
    assert_same_rows(table.read(), [(1,), (2,), (3,)])


def test_broadcasts_only_used_routes_and_distinct_layouts(tokens, broadcasts):
    decoded_df = decode_calls(
        tokens.calls, build_routes(build_manifest_from_pairs(tokens.pairs), FUNCTION)
    )
    expected = [
        (f"ns_{token}_fn_transfer", f'{{"to":"{token}","value":"1"}}')
        for token in TOKENS
    ]
    assert_same_rows(decoded_df.select("view_name", "args_json"), expected)
    assert (
        max_table_row_count(broadcasts, "view_name"),
        max_table_row_count(broadcasts, "layout"),
    ) == (len(TOKENS), 1)


def test_all_rows_does_not_broadcast_empty_views(publication, broadcasts):
    assert_same_rows(
        publication.all_rows().groupBy("kind").count(),
        [(kind, len(TOKENS)) for kind in KINDS],
    )
    assert max_table_row_count(broadcasts, "view_name") == 2 * len(TOKENS)


def test_stored_manifest_is_not_auto_broadcast_based_on_file_size(
    publication, tokens, capsys
):
    manifest_df = carry_over_generations(
        build_manifest_from_pairs(tokens.pairs), publication.manifest.read(), -1
    )
    manifest_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert_same_rows(
        manifest_df.select("view_name", "generation"),
        publication.generations().collect(),
    )


def test_row_totals_and_purge_broadcast_only_retired_generations(
    publication, broadcasts
):
    assert_same_rows(
        publication.row_totals().select("row_count"), [(1,)] * 2 * len(TOKENS)
    )
    assert max_table_row_count(broadcasts, "generation") == 1
    purge_retired_rows(publication)
    assert [publication.table(kind).read().count() for kind in KINDS] == [
        len(TOKENS)
    ] * 2
    assert max_table_row_count(broadcasts, "generation") == len(TOKEN_ENTRIES)


def test_connected_components_does_not_broadcast_wallets(spark, broadcasts):
    edges_df = spark.range(50).selectExpr(
        "concat('a', id) AS source", "concat('b', id) AS target"
    )
    expected = [(f"{prefix}{i}", f"a{i}", 2) for prefix in "ab" for i in range(50)]
    assert_same_rows(connected_components(edges_df), expected)
    assert all(df.isEmpty() for df in broadcasts)


def test_map_documents_limits_batches_to_one_mib(spark):
    def measure_batch(documents):
        return [(int(document), sum(map(len, documents))) for document in documents]

    padded_col = F.expr("rpad(string(nullif(id, 3)), IF(id = 7, 3000000, 100000), ' ')")
    batch_stats_col = map_documents(
        measure_batch, padded_col, "struct<number: bigint, held: bigint>"
    )
    rows_by_id = dict(spark.range(0, 100, 1, 1).select("id", batch_stats_col).collect())
    assert (rows_by_id.pop(3), rows_by_id.pop(7), len(rows_by_id)) == (
        None,
        (7, 3_000_000),
        98,
    )
    assert all(
        row.number == row_id and row.held <= 2**20 for row_id, row in rows_by_id.items()
    )


def test_mint_reachability_does_not_broadcast_relays(spark, tmp_path, broadcasts):
    builder = Tables()
    wallets = [ZERO_ADDRESS, *map(address, range(3))]
    for hops in range(3):
        builder.log(TOKENS[0], TRANSFER.log(wallets[hops], wallets[hops + 1], 1), hops)
    reachable_df = reach_of_mints(DataFolder(spark, builder.write(tmp_path)).logs)
    assert_same_rows(
        reachable_df, [(TOKENS[0], wallets[hops + 1], hops, hops) for hops in range(3)]
    )
    assert (
        max_table_row_count(broadcasts, "to_relay")
        == max_table_row_count(broadcasts, "from_relay")
        == 0
    )


def test_finds_views_replaced_by_large_batch_without_broadcast(
    publication, tokens, broadcasts
):
    incoming_views = Lookup.of(
        build_manifest_from_pairs(
            tokens.pairs.where(F.col("contract_address") == TOKENS[0])
        )
    )
    replaced_df = publication.views_named_like(incoming_views).select(
        "contract_address", "revision"
    )
    assert_same_rows(replaced_df, [(TOKENS[0], 1)] * len(TOKEN_ENTRIES))
    assert not broadcasts


def test_report_does_not_broadcast_view_totals(publication, capsys):
    report_df = publication.report()
    report_df.explain()
    joins = [
        line for line in capsys.readouterr().out.splitlines() if "LeftOuter" in line
    ]
    assert joins and not any("Broadcast" in join for join in joins)
    assert_same_rows(
        report_df.groupBy("row_count").count(),
        [(0, 3 * len(TOKENS)), (1, 2 * len(TOKENS))],
    )
