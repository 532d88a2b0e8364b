"""Run the producer or its individual steps, and maintain the warehouse's view list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.operators.catalog import (
    plan_contracts,
    get_publishable_definitions,
    get_rejected_contracts,
)
from hexloom.operators.messages import work_items
from hexloom.operators.registry import PAIR_KEY
from hexloom.operators.selection import Selection, select_contracts
from hexloom.operators.view_list import VIEW_KEY, compare_views, managed_views
from hexloom.plans.entry_point import RunInputs, run_all
from hexloom.plans.life_cycle import run_in_order
from hexloom.plans.producer import ProducerRun, produce
from hexloom.plans.view_upkeep import drop_views, stored_view_list, sync_views
from hexloom.queries.common import DataFolder
from hexloom.sources.raw import RUN_OPTIONS
from hexloom.sources.workspace import new_scratch_path

_STATEMENT_COUNT_EXPR = "event_count + function_count AS number_of_statements"


def _run_default_producer(
    spark: SparkSession, data_dir: str, dry_run: bool = False
) -> ProducerRun:
    return produce(
        DataFolder(spark, data_dir).selected,
        new_scratch_path(spark, "producer"),
        dry_run=dry_run,
    )


def produce_work_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send one JSON work item per publishable ABI of an active contract, and read them back."""
    return _run_default_producer(spark, data_dir).messages.selectExpr(
        *PAIR_KEY,
        "number_of_statements",
        "array_join(definitions.view_name, ',') AS view_names",
        "array_join(definitions.sig_hash, ',') AS sig_hashes",
    )


def produce_listed_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send work items for the requested contracts regardless of activity, and return the outcome per ABI."""
    data = DataFolder(spark, data_dir)
    selection = Selection(addresses=data.requested)
    selected = select_contracts(data.registry, data.logs, selection)
    run = produce(selected, new_scratch_path(spark, "producer"))
    return run.plan.join(run.messages, PAIR_KEY, "left").selectExpr(
        *PAIR_KEY,
        "IF(number_of_statements IS NULL, outcome, 'sent') AS outcome",
        "coalesce(number_of_statements, 0) AS number_of_statements",
    )


def produce_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each selected ABI would be published, without sending work items."""
    plan = _run_default_producer(spark, data_dir, dry_run=True).plan
    return plan.select(*PAIR_KEY, "outcome", "event_count", "function_count")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and return its summary metrics."""
    return _run_default_producer(spark, data_dir).summary()


def run_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute each create or drop run in the options table, including dry runs, and return one report per run."""
    data = DataFolder(spark, data_dir)
    inputs = RunInputs.of(data.registry, data.logs, data.views)
    return run_all(
        inputs, RUN_OPTIONS.read(spark, data_dir), new_scratch_path(spark, "runs")
    )


def run_view_life_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the options table's runs in order to one publication, reporting the changes and state after each."""
    data = DataFolder(spark, data_dir)
    inputs = RunInputs.of(data.registry, data.logs, data.views)
    return run_in_order(
        inputs,
        data.chain,
        RUN_OPTIONS.read(spark, data_dir),
        new_scratch_path(spark, "life-cycle"),
    )


def _build_registry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_contracts(DataFolder(spark, data_dir).parsed)


def reject_invalid_abis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry's unpublishable contract-ABI pairs, with the rejection stage and reason."""
    return get_rejected_contracts(_build_registry_plan(spark, data_dir))


def definitions_per_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and functions per valid contract-ABI pair, including pairs with none."""
    valid_pairs = _build_registry_plan(spark, data_dir).where("outcome != 'invalid'")
    return valid_pairs.selectExpr(
        *PAIR_KEY, "event_count", "function_count", _STATEMENT_COUNT_EXPR
    )


def exclude_long_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid contract-ABI pairs whose view names all fit the warehouse's length limit."""
    return (
        _build_registry_plan(spark, data_dir)
        .where("outcome IN ('empty', 'planned')")
        .select(*PAIR_KEY)
    )


def skip_empty_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publishable contract-ABI pairs with at least one event or function."""
    return (
        _build_registry_plan(spark, data_dir)
        .where("outcome = 'planned'")
        .selectExpr(*PAIR_KEY, _STATEMENT_COUNT_EXPR)
    )


def bundle_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one work item per publishable contract-ABI pair, with definitions as JSON, without sending it."""
    items = work_items(
        get_publishable_definitions(_build_registry_plan(spark, data_dir))
    )
    return items.withColumn("definitions", F.to_json("definitions")).drop(
        "sent_at_micros"
    )


def list_managed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the view list to managed views, identified by schema and owner."""
    return managed_views(DataFolder(spark, data_dir).views)


def drop_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the views that the drop job would remove, with the total count."""
    managed = list_managed_views(spark, data_dir)
    return managed.select(
        "table_name",
        "table_owner",
        managed.select(F.count("*")).scalar().alias("total_views"),
    )


def drop_managed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop managed views from a stored copy of the view list, and return the remaining views."""
    table = stored_view_list(
        DataFolder(spark, data_dir).views, new_scratch_path(spark, "views")
    )
    drop_views(table)
    return table.read().select(*VIEW_KEY, "table_owner", "created_at")


def preview_view_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the views that a sync would create, replace or drop."""
    data = DataFolder(spark, data_dir)
    view_diff = compare_views(data.manifest, data.views)
    return view_diff.where("action IS NOT NULL").selectExpr(
        "table_name", "action", "table_owner AS current_owner"
    )


def sync_managed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the manifest into a stored copy of the view list, and return the updated list."""
    data = DataFolder(spark, data_dir)
    table = stored_view_list(data.views, new_scratch_path(spark, "views"))
    sync_views(table, data.manifest)
    return table.read().drop("created_at", "defined_at")
