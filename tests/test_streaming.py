"""Recovery tests for streaming jobs that fail between two writes and are restarted."""

import json

import pytest

from hexloom.operators.calls import union_calls
from hexloom.operators.definition import FUNCTION
from hexloom.operators.manifest import build_manifest_from_pairs
from hexloom.plans.publication import Publication
from hexloom.queries.common import DataFolder
from hexloom.sources.history import ContractHistory
from hexloom.sources.raw import DELIVERIES, LOGS, REGISTRY, TRACES, TRANSACTIONS
from hexloom.streaming.decoders import CallDecoder, CatalogBuilder
from hexloom.streaming.feeds import read_parquet_stream
from hexloom.streaming.tallies import (
    ContractActivationTracker,
    TokenBalanceAggregator,
    HourlyEventCounter,
)
from tests.awkward_chain import ALICE, BOB, MAX_UINT256
from tests.builders import (
    TRANSFER,
    TRANSFER_CALL,
    Tables,
    build_abi_json,
    address,
    day_start,
    event,
)
from tests.compare import assert_same_rows
from tests.faults import stopping_before_commit

COIN = address("coin")
OTHER_COIN = address("other coin")
PAYMENT_LOG = TRANSFER.log(ALICE, BOB, MAX_UINT256)


class LandingZone:
    """Landing directories for raw files, plus the directory of the streaming job that consumes them."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.job_folder = str(root / "job")

    def land(self, table, tables):
        tables.land(table, self.root / table.name)

    def stream(self, table):
        return read_parquet_stream(self.spark, table, str(self.root / table.name))

    def run_with_a_stop(self, make_job, table, first_batch, second_batch, stop_at):
        """Process the first batch, inject a failure during the second, then restart the job and return it."""
        self.land(table, first_batch)
        make_job().catch_up(self.stream(table))
        self.land(table, second_batch)
        with stopping_before_commit(stop_at):
            make_job().catch_up(self.stream(table))
        job = make_job()
        job.catch_up(self.stream(table))
        return job


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    tables = Tables()
    for coin in (COIN, OTHER_COIN):
        tables.register(coin, build_abi_json(TRANSFER, TRANSFER_CALL))
        tables.log(coin, PAYMENT_LOG, copies=2)
        tables.transaction(coin, coin, TRANSFER_CALL.call(BOB, 1))
    return DataFolder(spark, tables.write(tmp_path_factory.mktemp("history")))


@pytest.fixture(scope="module")
def by_contract(spark, history, tmp_path_factory):
    return ContractHistory(
        spark, str(tmp_path_factory.mktemp("by_contract")), history.chain
    )


def make_payment_logs(*hours_late):
    """Build one log of the same payment per arrival delay. The n-th log has the same key on every call."""
    tables = Tables()
    for delay_hours in hours_late:
        tables.log(COIN, PAYMENT_LOG, block=0, hours_late=delay_hours)
    return tables


def deliveries(*bodies, on_day=1):
    tables = Tables()
    for index, body in enumerate(bodies):
        tables.deliver(f"day-{on_day}-{index}", body, on_day)
    return tables


@pytest.mark.parametrize("stop_at", ["totals", "seen"])
def test_balances_apply_each_transfer_exactly_once(spark, landing, stop_at):
    aggregator = landing.run_with_a_stop(
        lambda: TokenBalanceAggregator(spark, landing.job_folder),
        LOGS,
        make_payment_logs(0),
        make_payment_logs(0, 0, 500),
        stop_at,
    )
    assert_same_rows(
        aggregator.current().select("holder", "balance"),
        [(ALICE, str(-3 * MAX_UINT256)), (BOB, str(3 * MAX_UINT256))],
    )


def test_job_can_start_with_empty_source_directory(spark, landing):
    (landing.root / LOGS.name).mkdir()
    counter = HourlyEventCounter(spark, landing.job_folder)
    counter.catch_up(stream_df := landing.stream(LOGS))
    landing.land(LOGS, make_payment_logs(1))
    counter.catch_up(stream_df)
    assert_same_rows(counter.current(), [(COIN, TRANSFER.digest, day_start(1), 1, 0)])


def test_late_log_updates_its_event_time_window(spark, landing):
    counter = landing.run_with_a_stop(
        lambda: HourlyEventCounter(spark, landing.job_folder),
        LOGS,
        make_payment_logs(1),
        make_payment_logs(1, 500),
        "seen",
    )
    assert_same_rows(counter.current(), [(COIN, TRANSFER.digest, day_start(1), 2, 1)])


def test_activation_counts_persist_across_restarts(spark, landing, history):
    def make_tracker():
        return ContractActivationTracker(spark, landing.job_folder, history.registry)

    tracker = landing.run_with_a_stop(
        make_tracker,
        LOGS,
        make_payment_logs(96, 24, 72),
        make_payment_logs(96, 24, 72, 0),
        "contracts",
    )
    assert_same_rows(tracker.current(), [(COIN, 7, day_start(4))])


def test_late_trace_marks_successful_call_as_failed(spark, landing, history):
    def run_decoder():
        publication = Publication(spark, landing.job_folder)
        CallDecoder(publication).catch_up(
            union_calls(landing.stream(TRANSACTIONS), landing.stream(TRACES))
        )
        return publication.decoded(FUNCTION).selectExpr(
            "success", "get_json_object(args_json, '$.value')"
        )

    Publication(spark, landing.job_folder).manifest.overwrite(
        build_manifest_from_pairs(history.pairs)
    )
    tables = Tables()
    tables.transaction("payment", COIN, TRANSFER_CALL.call(BOB, 1))
    landing.land(TRANSACTIONS, tables)
    landing.land(TRACES, tables)
    assert_same_rows(run_decoder(), [(True, "1")])

    tables.trace(
        "payment", COIN, TRANSFER_CALL.call(BOB, 2), "Reverted", hours_late=500
    )
    landing.land(TRACES, tables)
    with stopping_before_commit("calls"):
        run_decoder()
    assert_same_rows(run_decoder(), [(False, "2")])


def test_duplicate_abi_only_updates_first_loaded_at(spark, landing):
    def make_registry_batch(day):
        tables = Tables()
        tables.register(COIN, build_abi_json(TRANSFER), day)
        tables.register(COIN, "not json", day)
        return tables

    builder = landing.run_with_a_stop(
        lambda: CatalogBuilder(spark, landing.job_folder),
        REGISTRY,
        make_registry_batch(9),
        make_registry_batch(3),
        "rejects",
    )
    assert_same_rows(
        builder.catalog.read().select("name", "first_loaded_at"),
        [("Transfer", day_start(3))],
    )
    assert_same_rows(
        builder.rejects.read().select("contract_address", "reason"),
        [(COIN, "bad_json")],
    )
