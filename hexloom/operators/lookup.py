"""Skew-aware joins of large fact tables to lookup tables. One contract can account for a third of the facts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.functions.text import string_literal
from hexloom.sources.workspace import checkpoint, observe

BROADCAST_SETTING = "spark.hexloom.broadcastBytes"
SMALL_TABLE_SETTING = "spark.hexloom.smallTableBytes"
HOT_KEY_SETTING = "spark.hexloom.hotKeyRows"
MAX_HOT_KEYS_SETTING = "spark.hexloom.busiestKeys"
FILTER_KEYS_SETTING = "spark.hexloom.filterKeys"

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_DEFAULTS = {
    BROADCAST_SETTING: 128 * 2**20,
    SMALL_TABLE_SETTING: 8 * 2**20,
    HOT_KEY_SETTING: 100_000,
    MAX_HOT_KEYS_SETTING: 10_000,
    FILTER_KEYS_SETTING: 10_000,
    _PARTITIONS_SETTING: 200,
}
_ROW_OVERHEAD_BYTES = 32

# Maximum lookup size to scan for distinct keys, since that scan runs in a single task.
_MAX_SEARCHED_BYTES = 64 * 2**20


def get_setting(df: DataFrame, name: str) -> int:
    """Read one of the size settings above from the DataFrame's Spark session."""
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def size_in_bytes(columns: Sequence[str], condition: str = "true") -> str:
    """Return a SQL aggregate that estimates the size in bytes of the rows matching ``condition``."""
    row_size = (
        f"octet_length(string(struct({', '.join(columns)}))) + {_ROW_OVERHEAD_BYTES}"
    )
    return f"coalesce(sum(IF({condition}, {row_size}, 0)), 0)"


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table, its measured size, and whether the facts joined to it may have hot keys."""

    rows: DataFrame
    size: int
    expects_skew: bool = True
    is_peer: bool = False

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Checkpoint the DataFrame and measure its size in the same pass."""
        df, metrics = observe(df, size=size_in_bytes(df.columns))
        return cls(checkpoint(df), metrics.get["size"])

    @classmethod
    def of_used(cls, df: DataFrame, facts: DataFrame, key: Sequence[str]) -> "Lookup":
        """Build a lookup of the rows whose key occurs in ``facts``. The fact side shuffles only its distinct keys."""
        return cls.of(
            df.join(facts.select(*key).distinct().hint("merge"), list(key), "left_semi")
        )

    def as_peer(self, expects_skew: bool = False) -> "Lookup":
        """Mark the lookup for a join with a table of similar size, so that it is broadcast only if small.

        In such a join, a broadcast puts load on the driver and saves little shuffling.
        """
        return replace(self, is_peer=True, expects_skew=expects_skew)

    def select(self, *columns: str) -> "Lookup":
        """Rename or drop columns. The measured size is kept as an upper bound."""
        return replace(self, rows=self.rows.selectExpr(*columns))

    def join(
        self,
        facts: DataFrame,
        key: Sequence[str],
        how: str = "inner",
        skew_by: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``facts``, as the left side, to this lookup.

        Lookups up to ``spark.hexloom.broadcastBytes`` are broadcast, so the facts are not shuffled.
        Otherwise both sides are shuffled and hot keys are salted. Detecting hot keys takes an extra pass
        over the facts, or over ``skew_by``, a cheaper DataFrame with a subset of the join key columns.
        """
        if self.fits_broadcast():
            return facts.join(F.broadcast(self.rows), list(key), how)
        if not self.expects_skew:
            return facts.join(self._shuffled(self.rows), list(key), how)
        skew_by = facts.select(*key) if skew_by is None else skew_by
        hot_keys = F.broadcast(self._hot_keys(skew_by))

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            return df.join(hot_keys, skew_by.columns, "left").selectExpr(
                "* EXCEPT (_salts)", f"{salt_expr} AS _salt"
            )

        # Salting by input partition ID distributes even exact duplicates, and is stable across task retries.
        salted_facts = add_salt(facts, "spark_partition_id() % coalesce(_salts, 1)")
        replicated_lookup = add_salt(
            self.rows, "explode(sequence(0, coalesce(_salts, 1) - 1))"
        )
        return salted_facts.join(
            self._shuffled(replicated_lookup), [*key, "_salt"], how
        ).drop("_salt")

    def prune(self, facts: DataFrame, key: Sequence[str]) -> DataFrame:
        """Drop unmatched facts ahead of a shuffle, if a broadcast semi-join is possible."""
        return self.join(facts, key, "left_semi") if self.fits_broadcast() else facts

    def narrow(self, facts: DataFrame, column: str) -> DataFrame:
        """Filter facts to the lookup's values of a string column, if it has at most ``spark.hexloom.filterKeys``.

        Unlike a join, this filter is pushed down to the scan. Parquet checks it against each row group's min/max
        statistics, dictionary and Bloom filter, and so skips most of a table that is sorted by the column.
        """
        if column not in self._filters:
            self._filters[column] = self._filter_on(column)
        return facts.where(self._filters[column])

    def in_tiers(
        self,
        facts: DataFrame,
        column: str,
        func: Callable[[DataFrame, "Lookup"], DataFrame],
    ) -> DataFrame:
        """Apply ``func(facts, lookup)``, which must process each value of the non-null ``column`` independently.

        Most facts belong to a few contracts. If the lookup is too large to broadcast, the most frequent
        keys get a separate lookup that usually fits. Only the long tail is shuffled, at the cost of a
        second scan. A small batch of facts has no long tail.
        """
        if self.fits_broadcast():
            return func(facts, self)
        key_counts, metrics = observe(
            self._busiest(facts.select(column)), listed="count(*)"
        )
        top_keys = F.broadcast(checkpoint(key_counts).select(column))
        top_df = func(
            facts.join(top_keys, column, "left_semi"),
            Lookup.of(self.rows.join(top_keys, column, "left_semi")),
        )
        if metrics.get["listed"] < get_setting(self.rows, MAX_HOT_KEYS_SETTING):
            return top_df
        return top_df.unionByName(
            func(
                facts.join(top_keys, column, "left_anti"),
                replace(self, expects_skew=False),
            )
        )

    def fits_broadcast(self) -> bool:
        """Whether the rows are within ``spark.hexloom.broadcastBytes``, and small too if they are a peer."""
        return (
            self.is_small()
            if self.is_peer
            else self.size <= get_setting(self.rows, BROADCAST_SETTING)
        )

    def is_small(self) -> bool:
        """Return whether the lookup is within both the broadcast threshold and ``spark.hexloom.smallTableBytes``."""
        return self.size <= min(
            get_setting(self.rows, SMALL_TABLE_SETTING),
            get_setting(self.rows, BROADCAST_SETTING),
        )

    def _shuffled(self, df: DataFrame) -> DataFrame:
        """Force a sort-merge join for a peer, since Spark may greatly underestimate its size and broadcast it."""
        return df.hint("merge") if self.is_peer else df

    @cached_property
    def _filters(self) -> dict[str, str]:
        return {}

    def _filter_on(self, column: str) -> str:
        if self.size > _MAX_SEARCHED_BYTES:
            return "true"
        max_keys = get_setting(self.rows, FILTER_KEYS_SETTING)
        values = (
            self.rows.select(column).dropna().coalesce(1).distinct().take(max_keys + 1)
            if self.size
            else []
        )
        if len(values) > max_keys:
            return "true"
        return (
            f"{column} IN ({', '.join(string_literal(value) for (value,) in values)})"
            if values
            else "false"
        )

    def _busiest(self, keys: DataFrame, above: int = 0) -> DataFrame:
        """Return the top N most frequent keys with their ``count``, keeping only counts greater than ``above``.

        With the defaults, any omitted key accounts for less than 0.01% of the rows.
        """
        counts = keys.groupBy(*keys.columns).count().where(f"count > {above}")
        return counts.orderBy(F.desc("count")).limit(
            get_setting(self.rows, MAX_HOT_KEYS_SETTING)
        )

    def _hot_keys(self, keys: DataFrame) -> DataFrame:
        """Return the top keys with too many rows for one task, with their salt bucket count as ``_salts``."""
        rows_per_salt = get_setting(self.rows, HOT_KEY_SETTING)
        salts_expr = f"least(ceil(count / {rows_per_salt}), {get_setting(self.rows, _PARTITIONS_SETTING)}) AS _salts"
        return checkpoint(
            self._busiest(keys, above=rows_per_salt).selectExpr(
                *keys.columns, salts_expr
            )
        )
