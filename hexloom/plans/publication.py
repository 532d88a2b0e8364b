"""A publication: the manifest, the decoded events and calls of its views, and the rejected records.

A table per view does not scale to millions of views. Instead, events share one table and calls another,
partitioned by block range and address bucket and sorted by view. Each view is a filter on its bucket.

Replacing a view is append-only: its rows and columns are written as a new generation, then its manifest row.
Readers skip retired generations, which remain in storage until the next purge.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hexloom.functions.text import ascii_upper
from hexloom.functions.time import floor_to_multiple
from hexloom.operators.calls import union_calls, deduplicate_calls
from hexloom.operators.definition import EVENT, FUNCTION, Definition
from hexloom.operators.generations import GENERATION_KEY, with_generation
from hexloom.operators.lookup import Lookup
from hexloom.operators.ordering import first_per_key
from hexloom.operators.routing import build_routes
from hexloom.operators.typed_views import FIXED_COLUMNS, ViewSet, parse_typed_arguments
from hexloom.sources.history import address_bucket_expr
from hexloom.sources.raw import Chain
from hexloom.sources.stored import StoredTable

BLOCKS_PER_RANGE = 50_000

KINDS = (EVENT, FUNCTION)

# Metadata flag for tables that may contain retired rows. Other tables are read without consulting the manifest.
HAS_RETIRED_ROWS = "has_retired_rows"

# The view name prefix before the kind. Shared by all views of a contract, and by names that differ only in case.
_NAME_STEM_EXPR = f"substring_index(substring_index({ascii_upper('view_name')}, '_EVT_', 1), '_FN_', 1)"


def block_range_start(block_number: str) -> str:
    """Return an SQL expression for the first block of the range containing ``block_number``."""
    return floor_to_multiple(block_number, BLOCKS_PER_RANGE)


def in_block_ranges(range_starts: Sequence[int]) -> str:
    """Return an SQL predicate for raw rows in the given block ranges. Its bounds are pushed down to the scan."""
    if not range_starts:
        return "false"
    in_bounds = f"block_number BETWEEN {min(range_starts)} AND {max(range_starts) + BLOCKS_PER_RANGE - 1}"
    return f"{in_bounds} AND {block_range_start('block_number')} IN ({', '.join(map(str, range_starts))})"


def _get_latest_revisions(views: DataFrame) -> DataFrame:
    return first_per_key(
        views,
        ["table_name"],
        "revision DESC" if "revision" in views.columns else "view_name",
    )


def _with_digest(views: DataFrame) -> DataFrame:
    """Add a ``digest`` of each manifest row's content. Null and missing columns hash the same."""
    views = with_generation(views.drop("revision"))
    content = F.struct(*sorted(views.columns))
    json_options = {
        "ignoreNullFields": "true",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    }
    return views.withColumn(
        "digest", F.unhex(F.sha2(F.to_json(content, json_options), 256))
    )


class Publication:
    """The stored tables under one folder. Stored calls also retain their raw ``error`` and ``input``.

    The partition ID for events and calls is the first block of the range plus the bucket number.
    ``arrivals`` exists once a stream writes events, and records the position of each log the stream has read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        bucket = address_bucket_expr(spark, "contract_address")
        name_bucket = address_bucket_expr(spark, _NAME_STEM_EXPR)
        self.manifest = StoredTable(
            spark,
            f"{folder}/manifest",
            name_bucket,
            ["view_name"],
            merge=_get_latest_revisions,
        )
        self.columns = StoredTable(spark, f"{folder}/columns", partition_by=name_bucket)
        self.rejects = StoredTable(
            spark, f"{folder}/rejects", merge=lambda rejects: rejects.distinct()
        )
        self.retractions = StoredTable(
            spark, f"{folder}/retractions", merge=lambda calls: calls.distinct()
        )
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")
        self.arrivals = StoredTable(
            spark,
            f"{folder}/arrivals",
            partition_by=block_range_start("evt_block_number"),
        )
        self.events = StoredTable(
            spark,
            f"{folder}/events",
            partition_by=f"{block_range_start('evt_block_number')} + {bucket}",
            sort_by=["view_name", "evt_block_number", "evt_index"],
        )
        self.calls = StoredTable(
            spark,
            f"{folder}/calls",
            partition_by=f"{block_range_start('txn_block_number')} + {bucket}",
            sort_by=["view_name", "txn_block_number", "txn_index"],
            merge=lambda calls: deduplicate_calls(calls, GENERATION_KEY),
        )
        self._stored_views = self._views_over_tables()
        for table in (self.manifest, self.events, self.calls):
            table.after_commit = self._stored_views.refresh

    def tables(self) -> list[StoredTable]:
        """Return all stored tables."""
        rejection_tables = [self.rejects, self.retractions, self.quarantine]
        return [
            self.events,
            self.calls,
            self.columns,
            self.manifest,
            *rejection_tables,
            self.arrivals,
        ]

    def refresh(self) -> None:
        """Reload all tables to pick up commits from other runs."""
        for table in self.tables():
            table.reload()

    def table(self, kind: str) -> StoredTable:
        """Return the table of decoded events or calls."""
        return self.events if kind == EVENT else self.calls

    def routes(self, kind: str) -> Lookup:
        """Build the lookup that routes logs or calls to the stored manifest's views of the given kind."""
        return build_routes(self.manifest.read(), kind)

    def views_named_like(self, views: Lookup) -> DataFrame:
        """Return the stored views that ``views`` would replace, with nulls for columns found only in ``views``."""
        empty_df = views.rows.limit(0)
        if not self.manifest.exists:
            return empty_df
        stored = self.manifest.read(self.manifest.partitions_of(views.rows))
        return empty_df.unionByName(
            views.as_peer().join(stored, ["table_name"], "left_semi"),
            allowMissingColumns=True,
        )

    def views_of(self, contracts: DataFrame) -> DataFrame:
        """Return the stored views of each ``contract_address``. For small inputs, no other views are shuffled.

        Names can be reassigned, so find every name these contracts have had, then resolve its current owner.
        """

        def filter_by_keys(views: DataFrame, keys: Lookup, column: str) -> DataFrame:
            return keys.join(keys.narrow(views, column), [column], "left_semi")

        views = self.manifest.read()
        addresses = Lookup.of(contracts.select("contract_address").distinct())
        revisions = self.manifest.read_unmerged()
        table_names = Lookup.of(
            filter_by_keys(revisions, addresses, "contract_address").select(
                "table_name"
            )
        ).as_peer()
        return addresses.join(
            filter_by_keys(views, table_names, "table_name"),
            ["contract_address"],
            "left_semi",
        )

    def define(self, views: DataFrame, replacing: Sequence[int] = ()) -> None:
        """Upsert views into the manifest by name, overwriting the buckets in ``replacing``.

        This makes their generations visible to readers.
        """
        self.manifest.append(
            views.withColumn("revision", F.lit(self.manifest.version).cast("long")),
            replacing,
        )

    def define_anew(self, views: DataFrame) -> DataFrame:
        """Overwrite the manifest and read it back. Drop inherited revisions, which would override later changes."""
        return self.manifest.overwrite(views.drop("revision"))

    def revise(self, views: DataFrame) -> None:
        """Atomically sync the manifest to ``views`` by appending the new and changed rows.

        Only buckets with a deleted view are rewritten. If nothing differs, the version is unchanged, so jobs
        that track it keep their routes.
        """
        if not self.manifest.partitions:
            self.define_anew(views)
            return
        desired = _with_digest(views)
        stored = _with_digest(self.manifest.read())
        # Force sort-merge joins: both sides grow with the manifest, however small its files are.
        changed = Lookup.of(desired.join(stored.hint("merge"), "digest", "left_anti"))
        removed = stored.join(views.hint("merge"), "table_name", "left_anti")
        upserts = changed.rows
        buckets_to_rewrite = self.manifest.partitions_of(removed)
        if buckets_to_rewrite:
            bucket_views = _with_digest(self.manifest.read(buckets_to_rewrite))
            upserts = upserts.unionByName(
                desired.join(bucket_views.hint("merge"), "digest", "left_semi")
            )
        if changed.size or buckets_to_rewrite:
            self.define(upserts.drop("digest"), buckets_to_rewrite)

    def generations(self) -> DataFrame:
        """Return each view's active generation. The result is never broadcast, so join it to per-view aggregates."""
        return (
            with_generation(self.manifest.read()).select(GENERATION_KEY).hint("merge")
        )

    def without_retired(
        self, table: StoredTable, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the rows of active generations by anti-joining the retired ones, which are usually far fewer."""
        stored = table.read_unmerged(partitions).select(GENERATION_KEY).distinct()
        retired = Lookup.of(
            stored.join(self.generations(), GENERATION_KEY, "left_anti")
        )
        return retired.join(
            table.read(partitions).dropna(subset=GENERATION_KEY),
            GENERATION_KEY,
            "left_anti",
        )

    def current(
        self, table: StoredTable, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the stored events, calls or columns, excluding retired rows."""
        df = table.read(partitions)
        if table.notes.get(HAS_RETIRED_ROWS):
            df = (
                self.without_retired(table, partitions)
                if self.manifest.exists
                else df.limit(0)
            )
        return df.drop("generation")

    def expect_retired_rows(self) -> None:
        """Make readers filter by the manifest. Call before a manifest change that does not write to every table."""
        for table in (self.events, self.calls, self.columns):
            if not table.notes.get(HAS_RETIRED_ROWS):
                table.record(**{HAS_RETIRED_ROWS: True})

    def decoded(self, kind: str, partitions: Sequence[int] | None = None) -> DataFrame:
        """Return the decoded events or calls of all views."""
        df = self.current(self.table(kind), partitions)
        return df.selectExpr(
            "view_name", *FIXED_COLUMNS[kind], "args_json", "decode_error"
        )

    def column_list(self) -> DataFrame:
        """Return the position, name and type of every column of every view."""
        return self.current(self.columns)

    def partitions_in_ranges(self, kind: str, range_starts: Sequence[int]) -> list[int]:
        """Return the stored partitions of the block ranges that begin at ``range_starts``."""
        return [
            p
            for p in self.table(kind).partitions
            if p - p % BLOCKS_PER_RANGE in range_starts
        ]

    def stored_views(self) -> ViewSet:
        """Return the manifest's views over stored rows. Registered views refresh on each write through this object."""
        return self._stored_views

    def _buckets_of(self, kind: str, contracts: DataFrame) -> list[int]:
        in_first_range = contracts.selectExpr(
            "contract_address", "0 AS evt_block_number", "0 AS txn_block_number"
        )
        return self.table(kind).partitions_of(in_first_range)

    def _partitions_in_buckets(self, kind: str, buckets: Sequence[int]) -> list[int]:
        return [
            partition
            for partition in self.table(kind).partitions
            if partition % BLOCKS_PER_RANGE in buckets
        ]

    def _views_over_tables(self) -> ViewSet:
        @cache
        def get_buckets(kind: str, address: str) -> list[int]:
            return self._buckets_of(
                kind,
                self.spark.range(1).select(F.lit(address).alias("contract_address")),
            )

        def read_view(view: Row) -> DataFrame:
            partitions = self._partitions_in_buckets(
                view.kind, get_buckets(view.kind, view.contract_address)
            )
            matches_view = (F.col("view_name") == view.view_name) & (
                F.col("generation") == view.generation
            )
            df = self.table(view.kind).read(partitions).where(matches_view)
            return parse_typed_arguments(
                df, Definition.from_catalog(view), list(FIXED_COLUMNS[view.kind])
            )

        return ViewSet(lambda: with_generation(self.manifest.read()), read_view)

    def live_views(self, chain: Chain) -> ViewSet:
        """Return the manifest's views over the raw tables. They do not require stored events or calls."""
        return ViewSet.over_raw_tables(
            self.manifest.read(),
            chain.logs,
            union_calls(chain.transactions, chain.traces),
        )

    def all_rows(self, columns: Sequence[str] = ("kind",)) -> DataFrame:
        """Return the decoded events and calls in a common schema, joined with the given manifest ``columns``."""
        common = [*GENERATION_KEY, "args_json", "decode_error"]
        events = self.events.read().selectExpr(
            *common, "evt_block_number", "evt_tx_hash", "evt_index", "boolean(NULL)"
        )
        calls = self.calls.read().select(
            *common, "txn_block_number", "txn_hash", "txn_index", "success"
        )
        metadata_columns = ["block_number", "tx_hash", "item_index", "success"]
        view_metadata = with_generation(self.manifest.read()).select(
            *GENERATION_KEY, *columns
        )
        event_keys, call_keys = (
            self.table(kind).read_unmerged().select(GENERATION_KEY) for kind in KINDS
        )
        views = Lookup.of_used(
            view_metadata, event_keys.union(call_keys), GENERATION_KEY
        )
        joined = views.join(
            events.union(calls).toDF(*common, *metadata_columns), GENERATION_KEY
        )
        return joined.select(
            "view_name", *columns, *metadata_columns, "args_json", "decode_error"
        )

    def row_count(self, kind: str) -> int:
        """Return the total number of events or calls across all views."""
        table = self.table(kind)
        if not (table.exists and self.manifest.exists):
            return 0
        generation_counts = table.read().groupBy(GENERATION_KEY).count()
        active_counts = generation_counts.join(
            self.generations(), GENERATION_KEY, "left_semi"
        )
        return active_counts.selectExpr("coalesce(sum(count), 0)").first()[0]

    def row_totals(self, *group_exprs: str) -> DataFrame:
        """Aggregate row statistics by view and by any ``group_exprs`` over ``block_number``."""
        events = self.current(self.events).selectExpr(
            "view_name",
            "evt_block_number AS block_number",
            "decode_error",
            "true AS success",
        )
        calls = self.current(self.calls).selectExpr(
            "view_name", "txn_block_number AS block_number", "decode_error", "success"
        )
        return (
            events.unionByName(calls)
            .groupBy("view_name", *map(F.expr, group_exprs))
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr("count_if(decode_error) AS decode_errors"),
                F.expr("count_if(NOT success) AS failed_calls"),
                F.expr("min(block_number) AS first_block"),
                F.expr("max(block_number) AS last_block"),
            )
        )

    def report(
        self, columns: Sequence[str] = ("view_name", "contract_address", "kind")
    ) -> DataFrame:
        """Return the given manifest ``columns`` and row statistics for every view, including empty views."""
        views = self.manifest.read().select(*columns)
        count_columns = ["row_count", "decode_errors", "failed_calls"]
        return views.join(self.row_totals().hint("merge"), "view_name", "left").fillna(
            0, count_columns
        )
