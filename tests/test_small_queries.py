"""Edge case tests with handwritten expected rows, to catch bugs shared with the reference model."""

import pytest

from hexloom.queries.catalog import catalog_default_names
from hexloom.queries.publishing import route_by_signature
from hexloom.queries.selection import filter_contract_list
from hexloom.sources.raw import REQUESTED_CONTRACTS
from tests.builders import Tables, build_abi_json, address, event, function, txn_hash
from tests.compare import assert_same_rows

BUSY, IDLE = address("busy"), address("idle")
PING = event("Ping", "bool arg0", "bool")
POKE = function("poke", "bool", "bool inp_1")


def chain(*requested_addresses) -> Tables:
    tables = Tables()
    tables.register(BUSY, build_abi_json(PING, POKE))
    tables.register(IDLE, "[]")
    tables.log(BUSY, PING.log(True, True), block=7, txn="direct", copies=5)
    tables.transaction("direct", BUSY, POKE.call(True, True), block=7, index=1)
    tables.trace("inner", BUSY, POKE.call(True, False), block=8, index=2)
    tables.trace("inner", IDLE, POKE.call(True, False), block=8, index=2)
    for contract_address in requested_addresses:
        tables.add(REQUESTED_CONTRACTS, contract_address)
    return tables


@pytest.mark.parametrize(
    ("requested", "kept"),
    [([], [BUSY, IDLE]), (["", None], [BUSY, IDLE]), ([IDLE], [IDLE])],
)
def test_filters_contracts_only_when_list_contains_addresses(
    spark, tmp_path, requested, kept
):
    pairs_df = filter_contract_list(spark, chain(*requested).write(tmp_path))
    assert_same_rows(pairs_df.select("contract_address"), zip(kept))


def test_default_names_exclude_explicit_names_matching_default_pattern(spark, tmp_path):
    names_df = catalog_default_names(spark, chain().write(tmp_path)).drop(
        "contract_address", "abi_id"
    )
    assert_same_rows(
        names_df, [(0, 1, "arg1", "inp_arg1"), (1, 0, "inp_0", "inp_inp_0")]
    )


def test_logs_transactions_and_traces_are_all_routed(spark, tmp_path):
    routed_df = route_by_signature(spark, chain().write(tmp_path)).drop(
        "view_name", "kind", "contract_address"
    )
    expected_calls = [
        ("poke(bool,bool)", 7, txn_hash("direct"), 1),
        ("poke(bool,bool)", 8, txn_hash("inner"), 2),
    ]
    assert_same_rows(
        routed_df, [("Ping(bool,bool)", 7, txn_hash("direct"), 0)] * 5 + expected_calls
    )
