"""Validate the registry, build the signature catalog and the manifest, and analyse them."""

from pyspark.sql import DataFrame, SparkSession

from hexloom.analytics import signatures
from hexloom.operators.catalog import (
    DEFINITION_KEY,
    build_catalog,
    explode_inputs,
    plan_contracts,
    get_publishable_definitions,
    find_unnamed_inputs,
)
from hexloom.operators.definition import EVENT, FUNCTION
from hexloom.operators.lookup import Lookup
from hexloom.operators.manifest import (
    MANIFEST_COLUMNS,
    find_shadowed_views,
    deduplicate_views,
)
from hexloom.operators.registry import PAIR_KEY, explode_entries
from hexloom.plans.loading import load_registry
from hexloom.queries.common import DataFolder, new_publication
from hexloom.sources.stored import StoredTable
from hexloom.sources.workspace import checkpoint, new_scratch_path


def validate_abis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the registry's valid and rejected contract-ABI pairs, and return each with any rejection reason."""
    loaded = load_registry(
        DataFolder(spark, data_dir).registry, new_scratch_path(spark, "registry")
    )
    return loaded.all_rows().select(*PAIR_KEY, "copies", "reason")


def abi_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries of all valid ABIs, including constructors, fallbacks and errors, which have no view."""
    return explode_entries(DataFolder(spark, data_dir).parsed).selectExpr(
        *DEFINITION_KEY,
        "entry.type AS entry_type",
        "entry.declared_name",
        "bigint(size(entry.inputs)) AS input_count",
        "entry.output_count",
    )


def signature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every event and function in the registry with its unique name, signature, hash and view name."""
    catalog = DataFolder(spark, data_dir).catalog.selectExpr(
        *DEFINITION_KEY,
        "kind",
        "name",
        "signature",
        "sig_hash",
        "view_name",
        "inputs_json",
    )
    return StoredTable(spark, new_scratch_path(spark, "catalog")).overwrite(catalog)


def _get_definitions(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return DataFolder(spark, data_dir).catalog.where(f"kind = '{kind}'")


def _build_lazily_hashed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog with hashing as a separate step, which Spark prunes unless ``sig_hash`` is selected."""
    return build_catalog(DataFolder(spark, data_dir).parsed)


def catalog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all events in the registry, with overloads disambiguated by a number."""
    return (
        _build_lazily_hashed_catalog(spark, data_dir)
        .where(f"kind = '{EVENT}'")
        .select(*DEFINITION_KEY, "name", "signature")
    )


def catalog_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all functions in the registry, including read-only ones, with overloads disambiguated by a number."""
    return (
        _build_lazily_hashed_catalog(spark, data_dir)
        .where(f"kind = '{FUNCTION}'")
        .select(*DEFINITION_KEY, "name", "signature")
    )


def catalog_event_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic0 hash of each distinct event signature."""
    return (
        _get_definitions(spark, data_dir, EVENT)
        .selectExpr("signature", "sig_hash AS topic")
        .distinct()
    )


def catalog_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selector of each distinct function signature."""
    return (
        _get_definitions(spark, data_dir, FUNCTION)
        .selectExpr("signature", "sig_hash AS selector")
        .distinct()
    )


def catalog_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per definition input, with its name, canonical type, indexed flag and view column."""
    return explode_inputs(
        _build_lazily_hashed_catalog(spark, data_dir), *DEFINITION_KEY
    )


def catalog_default_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unnamed inputs with their default names: ``arg<n>`` for events, ``inp_<n>`` for functions."""
    unnamed_inputs = find_unnamed_inputs(DataFolder(spark, data_dir).parsed)
    return unnamed_inputs.select(
        *DEFINITION_KEY, "input_index", "input_name", "column_name"
    )


def catalog_inputs_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each definition's inputs as JSON for use by external decoders."""
    return _build_lazily_hashed_catalog(spark, data_dir).select(
        *DEFINITION_KEY, "inputs_json"
    )


def catalog_view_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each definition's view name, built from its namespace, address, kind and unique name."""
    return _build_lazily_hashed_catalog(spark, data_dir).select(
        *DEFINITION_KEY, "view_name"
    )


def view_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manifest of views to publish: one definition per view name, from active, valid ABIs."""
    return (
        new_publication(spark, DataFolder(spark, data_dir).manifest)
        .manifest.read()
        .selectExpr(*MANIFEST_COLUMNS)
    )


def view_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find definitions whose view is shadowed by another ABI or by a name that differs only in case."""
    candidates = checkpoint(
        get_publishable_definitions(
            plan_contracts(DataFolder(spark, data_dir).selected)
        ).drop("inputs")
    )
    return find_shadowed_views(candidates, Lookup.of(deduplicate_views(candidates)))


def signature_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signature with its hash, declaration frequency and most common inputs."""
    return signatures.dictionary(DataFolder(spark, data_dir).catalog)


def signature_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find signature hashes that are ambiguous without a contract address."""
    return signatures.find_signature_collisions(DataFolder(spark, data_dir).catalog)


def contract_standards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each registered contract is a token, an NFT, a pool or a proxy."""
    return signatures.detect_standards(DataFolder(spark, data_dir).parsed)


def interface_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group registered contracts by the set of events and functions they declare."""
    return signatures.group_by_interface(DataFolder(spark, data_dir).catalog)


def abi_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the additions, removals and changes in each new version of a contract's ABI."""
    return signatures.diff_abi_versions(DataFolder(spark, data_dir).parsed)
