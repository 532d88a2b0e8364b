"""Build and compare manifests. A manifest lists the published definitions, one per view name."""

from pyspark.sql import DataFrame

from hexloom.functions.text import ascii_upper
from hexloom.operators.catalog import (
    DEFAULT_NAMESPACE,
    DEFINITION_KEY,
    plan_contracts,
    get_publishable_definitions,
)
from hexloom.operators.lookup import Lookup
from hexloom.operators.ordering import first_per_key
from hexloom.operators.registry import parse_abis
from hexloom.operators.selection import Selection, select_contracts

MANIFEST_COLUMNS = [
    "view_name",
    "contract_address",
    "abi_id",
    "kind",
    "name",
    "signature",
    "sig_hash",
    "inputs_json",
]

_TABLE_NAME_EXPR = f"{ascii_upper('view_name')} AS table_name"
_PRECEDENCE_ORDER = "abi_id, entry_index, contract_address"


def deduplicate_views(candidates: DataFrame) -> DataFrame:
    """Keep one definition per view name.

    The warehouse ``table_name`` is case-insensitive, so names that differ only in case also collide.
    The result is deterministic, regardless of row order.
    """
    keyed_df = candidates.selectExpr("*", _TABLE_NAME_EXPR)
    return first_per_key(keyed_df, ["table_name"], _PRECEDENCE_ORDER)


def get_latest_views(candidates: DataFrame, *tiebreakers: str) -> DataFrame:
    """Like ``deduplicate_views``, but prefer the latest ``sent_at``. ``tiebreakers`` order duplicate definitions."""
    keyed_df = candidates.drop("table_name").selectExpr("*", _TABLE_NAME_EXPR)
    return first_per_key(
        keyed_df,
        ["table_name"],
        ", ".join(["sent_at DESC", _PRECEDENCE_ORDER, *tiebreakers]),
    )


def build_manifest_from_pairs(
    pairs: DataFrame, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Build the manifest for the given contract-ABI pairs."""
    plan = plan_contracts(parse_abis(pairs, hashed=True), namespace)
    return deduplicate_views(get_publishable_definitions(plan, namespace))


def build_manifest(
    registry: DataFrame,
    logs: DataFrame,
    selection: Selection = Selection(),
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Build the manifest for the selected contracts."""
    return build_manifest_from_pairs(
        select_contracts(registry, logs, selection), namespace
    )


def find_shadowed_views(candidates: DataFrame, manifest: Lookup) -> DataFrame:
    """Return candidates dropped in a name collision, with the winning definition and their ``difference`` from it."""
    winner_expr = (
        f"struct({', '.join(DEFINITION_KEY)}, signature, inputs_json) AS winner"
    )
    winners = manifest.select("table_name", winner_expr)
    return (
        winners.join(candidates.selectExpr("*", _TABLE_NAME_EXPR), ["table_name"])
        .where(" OR ".join(f"{column} != winner.{column}" for column in DEFINITION_KEY))
        .selectExpr(
            *DEFINITION_KEY,
            "view_name",
            "winner.abi_id AS winner_abi_id",
            "winner.entry_index AS winner_entry_index",
            """CASE WHEN signature != winner.signature THEN 'signature'
                    WHEN inputs_json != winner.inputs_json THEN 'inputs'
                    ELSE 'none' END AS difference""",
        )
    )


def diff_manifests(old_manifest: DataFrame, new_manifest: DataFrame) -> DataFrame:
    """Classify each view in either manifest as ``added``, ``removed``, ``replaced`` or ``unchanged``.

    A view is replaced only if it would decode differently; a different source ABI alone is not a change.
    """
    join_key = ["view_name", "contract_address"]
    old_df = old_manifest.selectExpr(*join_key, "struct(sig_hash, inputs_json) AS old")
    new_df = new_manifest.selectExpr(*join_key, "struct(sig_hash, inputs_json) AS new")
    return old_df.join(new_df, join_key, "full").selectExpr(
        *join_key,
        """CASE WHEN old IS NULL THEN 'added'
                WHEN new IS NULL THEN 'removed'
                WHEN old != new THEN 'replaced'
                ELSE 'unchanged' END AS action""",
    )
