"""Incremental aggregations over the log stream."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.analytics.tokens import (
    aggregate_holdings,
    to_balance_deltas,
    format_balances,
    transfers,
)
from hexloom.functions.text import first_topic
from hexloom.functions.time import IS_LATE, floor_to_multiple, utc_day_number, utc_hour
from hexloom.operators.events import LOG_KEY, distinct_logs
from hexloom.operators.lookup import Lookup
from hexloom.operators.ordering import top_per_key
from hexloom.operators.selection import DEFAULT_MIN_LOGS, log_counts
from hexloom.plans.publication import block_range_start
from hexloom.sources.stored import StoredTable
from hexloom.streaming.job import BatchId, StreamJob, append_once, lacks_batch


class ContractActivationTracker(StreamJob):
    """Counts logs per contract and records when each registered contract reaches ``min_logs``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: DataFrame,
        min_logs: int = DEFAULT_MIN_LOGS,
    ):
        super().__init__(spark, folder)
        self._min_logs = max(min_logs, 1)
        self._registered = Lookup.of(
            registry.selectExpr("contract_address", "true AS is_registered").distinct()
        )
        self.contracts = StoredTable(spark, f"{folder}/contracts", merge=self._add_up)

    def _add_up(self, activity: DataFrame) -> DataFrame:
        # collect_list is bounded: each row has at most min_logs timestamps, and each contract has few rows.
        earliest_expr = (
            f"slice(sort_array(flatten(collect_list(earliest))), 1, {self._min_logs})"
        )
        totals = activity.groupBy("contract_address").agg(
            F.expr("sum(log_count) AS log_count"),
            F.expr(f"{earliest_expr} AS earliest"),
            F.expr("bool_or(is_registered) AS is_registered"),
        )
        activated_at_expr = f"IF(is_registered, try_element_at(earliest, {self._min_logs}), NULL) AS activated_at"
        return totals.selectExpr("*", activated_at_expr)

    def process(self, batch: DataFrame, batch_id: BatchId) -> None:
        arrivals = batch.selectExpr("address AS contract_address", "loaded_at")
        earliest_df = top_per_key(
            arrivals, ["contract_address"], "loaded_at", self._min_logs, "place"
        ).selectExpr("contract_address", "array(loaded_at) AS earliest")
        counts = self._registered.join(log_counts(batch), ["contract_address"], "left")
        append_once(
            self.contracts,
            self._add_up(counts.unionByName(earliest_df, allowMissingColumns=True)),
            batch_id,
        )

    def current(self) -> DataFrame:
        """Return the registered contracts with at least ``min_logs`` logs."""
        active_contracts = self.contracts.read().where("activated_at IS NOT NULL")
        return active_contracts.select("contract_address", "log_count", "activated_at")


class _DistinctLogAggregator(StreamJob):
    """Aggregates each log into ``totals`` exactly once, no matter how late its duplicates arrive.

    Previously seen keys are partitioned by block range, so each batch scans only the ranges it covers.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partition_by: str | None = None
    ):
        super().__init__(spark, folder)
        self.totals = StoredTable(
            spark, f"{folder}/totals", partition_by=partition_by, merge=self._add_up
        )
        self.seen = StoredTable(
            spark,
            f"{folder}/seen",
            partition_by=block_range_start("block_number"),
            sort_by=LOG_KEY,
        )

    @abstractmethod
    def _relevant(self, logs: DataFrame) -> DataFrame:
        """Return the deduplicated logs to aggregate, including their key columns."""

    @abstractmethod
    def _contributions(self, logs: DataFrame) -> DataFrame:
        """Convert the selected logs to deltas with the same schema as the totals."""

    @abstractmethod
    def _add_up(self, df: DataFrame) -> DataFrame:
        """Aggregate deltas and totals to one row per key."""

    def _unseen(self, logs: Lookup) -> DataFrame:
        """Drop seen logs. Prune the much larger stored key set by the batch first, so only duplicates are shuffled."""
        if not self.seen.exists:
            return logs.rows
        seen_keys = self.seen.read(self.seen.partitions_of(logs.rows))
        return logs.rows.join(
            logs.select(*LOG_KEY).prune(seen_keys, LOG_KEY), LOG_KEY, "left_anti"
        )

    def process(self, batch: DataFrame, batch_id: BatchId) -> None:
        if lacks_batch(self.seen, batch_id):
            logs = Lookup.of(self._relevant(batch))
            # Write totals first, so a replay after a failure between the writes does not drop its logs as duplicates.
            append_once(
                self.totals,
                self._add_up(self._contributions(self._unseen(logs))),
                batch_id,
            )
            append_once(self.seen, logs.rows.select(*LOG_KEY), batch_id)


class HourlyEventCounter(_DistinctLogAggregator):
    """Counts logs by contract, first topic and hour of block time. Late logs update their event-time hour."""

    _KEY = ("contract_address", "first_topic", "hour_start")

    def __init__(self, spark: SparkSession, folder: str):
        week_expr = floor_to_multiple(utc_day_number("hour_start"), 7)
        super().__init__(spark, folder, partition_by=week_expr)

    def _relevant(self, logs: DataFrame) -> DataFrame:
        columns = [
            "address AS contract_address",
            f"coalesce({first_topic('topics')}, '') AS first_topic",
            f"{utc_hour('block_timestamp')} AS hour_start",
            f"{IS_LATE} AS is_late",
        ]
        return distinct_logs(logs, columns)

    def _contributions(self, logs: DataFrame) -> DataFrame:
        return logs.selectExpr(
            *self._KEY, "1L AS log_count", "bigint(is_late) AS late_logs"
        )

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._KEY).agg(
            F.expr("sum(log_count) AS log_count"), F.expr("sum(late_logs) AS late_logs")
        )

    def current(self) -> DataFrame:
        """Return the current hourly counts."""
        return self.totals.read()


class TokenBalanceAggregator(_DistinctLogAggregator):
    """Maintains exact balances per token and holder."""

    def _relevant(self, logs: DataFrame) -> DataFrame:
        return transfers(logs)

    def _contributions(self, logs: DataFrame) -> DataFrame:
        return to_balance_deltas(logs)

    def _add_up(self, df: DataFrame) -> DataFrame:
        return aggregate_holdings(df)

    def current(self) -> DataFrame:
        """Return the current token balances."""
        return format_balances(self.totals.read())
