"""Analyze signatures, interfaces and ABI versions across the registry using the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.operators.catalog import build_catalog
from hexloom.operators.lookup import Lookup
from hexloom.operators.ordering import first_per_key, number_rows
from hexloom.operators.registry import PAIR_KEY, get_addresses_with_abi
from hexloom.sources.workspace import checkpoint

# Required signatures for each standard; the first matching standard takes precedence.
STANDARDS = {
    "collectible": [
        "fn:ownerOf(uint256)",
        "fn:safeTransferFrom(address,address,uint256)",
    ],
    "token": [
        "fn:transfer(address,uint256)",
        "fn:approve(address,uint256)",
        "fn:balanceOf(address)",
        "evt:Transfer(address,address,uint256)",
    ],
    "pool": ["evt:Sync(uint112,uint112)"],
    "proxy": ["evt:Upgraded(address)"],
}

_SIGNATURE_KEY = ["kind", "signature"]
_CONTRACT_COUNT_EXPR = "count(DISTINCT contract_address) AS contract_count"


def dictionary(catalog: DataFrame) -> DataFrame:
    """Return each signature with its hash, the number of contracts declaring it, and its most common inputs."""
    group_key = [*_SIGNATURE_KEY, "sig_hash"]
    declarations = checkpoint(
        catalog.select(*group_key, "inputs_json", "contract_address")
    )
    variants = (
        declarations.groupBy(*group_key, "inputs_json")
        .agg(F.expr(_CONTRACT_COUNT_EXPR))
        .groupBy(*group_key)
        .agg(
            F.expr("count(*) AS variant_count"),
            F.expr(
                "min(struct(-contract_count, inputs_json)).inputs_json AS usual_inputs_json"
            ),
        )
    )
    return (
        declarations.groupBy(*group_key)
        .agg(F.expr(_CONTRACT_COUNT_EXPR))
        .join(variants, group_key)
    )


def find_signature_collisions(catalog: DataFrame) -> DataFrame:
    """Return the distinct signatures and indexed-input layouts that share a hash."""
    indexed_flags_expr = "array_join(transform(inputs, input -> IF(input.indexed, '1', '0')), '') AS indexed_flags"
    group_key = ["kind", "sig_hash", "signature", "indexed_flags"]
    variants = (
        catalog.selectExpr("*", indexed_flags_expr)
        .groupBy(*group_key)
        .agg(F.expr(_CONTRACT_COUNT_EXPR))
    )
    # Contracts are already aggregated, so each window partition holds only the few variants of one hash.
    layout_count_expr = "count(*) OVER (PARTITION BY kind, sig_hash) AS layout_count"
    return variants.selectExpr(*group_key, layout_count_expr, "contract_count").where(
        "layout_count > 1"
    )


def _get_contract_signatures(catalog: DataFrame) -> DataFrame:
    return catalog.selectExpr(
        "contract_address", "kind", "concat(kind, ':', signature) AS member"
    ).distinct()


def detect_standards(parsed_abis: DataFrame) -> DataFrame:
    """Classify each contract with a valid ABI by the standard its combined ABIs implement, or as ``other``."""
    parsed_abis = checkpoint(parsed_abis)
    when_clauses = " ".join(
        f"WHEN count_if(member IN ({', '.join(map(repr, signatures))})) = {len(signatures)} THEN '{standard}'"
        for standard, signatures in STANDARDS.items()
    )
    classified = (
        _get_contract_signatures(build_catalog(parsed_abis))
        .groupBy("contract_address")
        .agg(
            F.expr(f"CASE {when_clauses} END AS standard"),
            F.expr("count_if(kind = 'evt') AS event_signatures"),
            F.expr("count_if(kind = 'fn') AS function_signatures"),
        )
    )
    defaults = {"standard": "other", "event_signatures": 0, "function_signatures": 0}
    return (
        get_addresses_with_abi(parsed_abis)
        .join(classified, "contract_address", "left")
        .fillna(defaults)
    )


def group_by_interface(catalog: DataFrame) -> DataFrame:
    """Group contracts that declare the same set of signatures, such as clones and forks.

    The ID is a hash of the sorted signatures, so a contract's distinct signatures must be collected
    into one row. Group members are counted rather than collected, so any number of clones is safe.
    """
    contracts = checkpoint(
        _get_contract_signatures(catalog)
        .groupBy("contract_address")
        .agg(
            F.expr(
                "sha2(array_join(sort_array(collect_list(member)), ';'), 256) AS interface_id"
            ),
            F.expr("count(*) AS signature_count"),
        )
    )
    groups = contracts.groupBy("interface_id").agg(
        F.expr("count(*) AS group_size"),
        F.expr("min(contract_address) AS first_address"),
    )
    joined = Lookup.of(groups).join(contracts, ["interface_id"])
    return joined.select(*contracts.columns, "group_size", "first_address")


def diff_abi_versions(parsed_abis: DataFrame) -> DataFrame:
    """Return the signatures ``added``, ``removed`` or ``changed`` between consecutive ABI versions of a contract."""
    valid_abis = checkpoint(parsed_abis.where("reason IS NULL"))
    versions = number_rows(
        valid_abis.select(*PAIR_KEY, "first_loaded_at"),
        ["first_loaded_at", "abi_id"],
        "version_number",
        within=["contract_address"],
    )
    previous_versions = versions.selectExpr(
        "contract_address", "version_number + 1 AS version_number", "abi_id AS old_id"
    )
    diff_sides = versions.join(
        previous_versions, ["contract_address", "version_number"]
    ).selectExpr(
        "contract_address",
        "version_number",
        "abi_id AS new_id",
        "stack(2, abi_id, true, old_id, false) AS (side_id, is_new)",
    )
    diff_sides = checkpoint(diff_sides.withColumnRenamed("side_id", "abi_id"))

    catalog = build_catalog(valid_abis.join(diff_sides, PAIR_KEY, "left_semi"))
    definitions = first_per_key(catalog, [*PAIR_KEY, *_SIGNATURE_KEY], "entry_index")
    group_key = ["contract_address", "version_number", "new_id", *_SIGNATURE_KEY]
    change_type_expr = """CASE WHEN bool_and(is_new) THEN 'added'
                     WHEN NOT bool_or(is_new) THEN 'removed'
                     WHEN min(inputs_json) != max(inputs_json) THEN 'changed' END AS change_type"""
    diff = (
        definitions.join(diff_sides, PAIR_KEY)
        .groupBy(*group_key)
        .agg(F.expr(change_type_expr))
    )
    return diff.where("change_type IS NOT NULL").withColumnRenamed("new_id", "abi_id")
