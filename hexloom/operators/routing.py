"""Match logs and calls to their definitions on ``contract_address`` and ``sig_hash``."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.operators.catalog import build_catalog
from hexloom.operators.decoding import layout_by_kind, with_layout
from hexloom.operators.generations import GENERATION_KEY, with_generation
from hexloom.operators.lookup import Lookup, size_in_bytes
from hexloom.operators.ordering import first_per_key
from hexloom.operators.registry import parsed_registry
from hexloom.operators.selection import filter_by_addresses
from hexloom.sources.workspace import checkpoint, observe

ROUTE_KEY = ["contract_address", "sig_hash"]


def _drop_unused_nested_layout(routes: Lookup, nested_count: int) -> Lookup:
    if nested_count:
        return routes
    return replace(
        routes,
        rows=routes.rows.withColumn("layout", F.col("layout").dropFields("nested")),
    )


def build_routes(manifest: DataFrame, kind: str) -> Lookup:
    """Build a lookup of view name, generation and ``layout`` for one kind. Drops ``layout.nested`` if unused."""
    views = with_layout(
        with_generation(manifest).where(f"kind = '{kind}'"),
        kind,
        [*ROUTE_KEY, *GENERATION_KEY],
    )
    views, metrics = observe(views, nested="count(layout.nested)")
    return _drop_unused_nested_layout(Lookup.of(views), metrics.get["nested"])


def compute_manifest_and_routes(
    manifest: DataFrame, kinds: Sequence[str]
) -> tuple[Lookup, dict[str, Lookup]]:
    """Materialize a manifest and, in the same pass, the equivalent of ``build_routes`` for each kind."""
    columns = [*ROUTE_KEY, *GENERATION_KEY, "layout"]
    metric_exprs = {"size": size_in_bytes(manifest.columns)}
    for kind in kinds:
        metric_exprs[f"{kind}_size"] = size_in_bytes(columns, f"kind = '{kind}'")
        metric_exprs[f"{kind}_nested"] = (
            f"count_if(kind = '{kind}' AND layout.nested IS NOT NULL)"
        )
    views, metrics = observe(
        with_generation(manifest).withColumn("layout", layout_by_kind(kinds)),
        **metric_exprs,
    )
    views = checkpoint(views)

    def get_routes(kind: str) -> Lookup:
        routes = Lookup(
            views.where(f"kind = '{kind}'").select(columns), metrics.get[f"{kind}_size"]
        )
        return _drop_unused_nested_layout(routes, metrics.get[f"{kind}_nested"])

    return Lookup(views.select(manifest.columns), metrics.get["size"]), {
        kind: get_routes(kind) for kind in kinds
    }


def build_declared_routes(
    registry: DataFrame, contracts: DataFrame, kind: str
) -> Lookup:
    """Build a lookup of ``signature`` and ``layout`` for every hash the contracts declare, published or not."""
    declared_df = build_catalog(
        parsed_registry(filter_by_addresses(registry, contracts))
    ).where(f"kind = '{kind}'")
    deduplicated_df = first_per_key(declared_df, ROUTE_KEY, "abi_id, entry_index")
    return Lookup.of(with_layout(deduplicated_df, kind, [*ROUTE_KEY, "signature"]))


def join_routes(
    df: DataFrame,
    routes: Lookup,
    how: str = "inner",
    collapse: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join rows to their routes, scaling to any number of routes.

    ``collapse`` deduplicates before the join, on a key that spreads a hot contract across partitions.
    This keeps layouts out of that shuffle and avoids decoding duplicates.

    Every broadcast passes through the driver, so unless the lookup is small, an extra pass over ``df`` first
    prunes it to the routes in use. Layouts make up most of its size but have low cardinality, so the pruned
    routes hold only a layout ID, and the distinct layouts are joined back afterwards.
    """

    def join_tier(df: DataFrame, routes: Lookup) -> DataFrame:
        contracts = df.select("contract_address")
        if collapse:
            df = collapse(routes.prune(df, ROUTE_KEY) if how == "inner" else df)
        return routes.join(df, ROUTE_KEY, how, skew_by=contracts)

    if how == "inner":
        df = routes.narrow(df, "contract_address")
    if routes.is_small():
        return join_tier(df, routes)
    if "layout" not in routes.rows.columns:
        return Lookup.of_used(routes.rows, df, ROUTE_KEY).in_tiers(
            df, "contract_address", join_tier
        )
    hashed_df = routes.rows.selectExpr(
        "*", "unhex(left(sha2(to_json(layout), 256), 32)) AS layout_id"
    )
    used_routes = Lookup.of_used(hashed_df.drop("layout"), df, ROUTE_KEY)
    layouts = Lookup.of_used(
        hashed_df.select("layout_id", "layout").distinct(),
        used_routes.rows,
        ["layout_id"],
    )
    return layouts.join(
        used_routes.in_tiers(df, "contract_address", join_tier), ["layout_id"], "left"
    ).drop("layout_id")
