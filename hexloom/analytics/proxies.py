"""Resolve upgradeable proxies and decode their logs and calls with the implementation's ABI."""

from pyspark.sql import DataFrame

from hexloom.analytics.standards import UPGRADED
from hexloom.functions.text import first_topic
from hexloom.operators.calls import (
    CALL_METADATA_COLUMNS,
    deduplicate_calls,
    with_route_key,
)
from hexloom.operators.decoding import build_argument_exprs, decode_json_arguments
from hexloom.operators.definition import EVENT, FUNCTION
from hexloom.operators.events import (
    LOG_KEY,
    decode_distinct_events,
    distinct_logs,
    is_event,
)
from hexloom.operators.lookup import Lookup, size_in_bytes
from hexloom.operators.ordering import (
    first_per_key,
    last_non_null_before,
    with_running_values,
)
from hexloom.operators.registry import get_addresses_with_abi, parsed_registry
from hexloom.operators.routing import ROUTE_KEY, build_declared_routes
from hexloom.operators.selection import filter_by_addresses
from hexloom.sources.workspace import checkpoint, observe, materialize_to_parquet

_IS_DELEGATED = "upgrade IS NULL AND in_force IS NOT NULL"


def extract_upgrades(logs: DataFrame) -> DataFrame:
    """Return deduplicated upgrade events with their ``proxy_address``, log position and new ``target``."""
    return decode_distinct_events(
        logs, UPGRADED, ["address AS proxy_address", "inp_implementation AS target"]
    )


def _upgrade_struct_expr(target_expr: str) -> str:
    return f"struct(block_number, log_index, {target_expr} AS target)"


def _decode_delegated(
    delegated: DataFrame, kind: str, registry: DataFrame, upgrades: DataFrame
) -> DataFrame:
    """Decode rows by joining definitions on ``implementation`` and ``sig_hash``. Unmatched rows are kept undecoded."""
    declared_routes = build_declared_routes(
        registry, upgrades.selectExpr("target AS contract_address"), kind
    )
    routes = declared_routes.select(
        "contract_address AS implementation", "* EXCEPT (contract_address)"
    )
    return decode_json_arguments(
        routes.join(delegated, ["implementation", "sig_hash"], "left"), kind
    )


def proxy_events(logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Decode each proxy log with the ABI of the implementation that was active when it was emitted."""
    upgrades = checkpoint(extract_upgrades(logs))
    proxies = Lookup.of(upgrades.selectExpr("proxy_address AS address").distinct())
    proxy_logs = distinct_logs(
        proxies.join(logs, ["address"], "left_semi"),
        ["address AS proxy_address", "topics", "data"],
    )
    (target_expr,) = build_argument_exprs(UPGRADED).values()
    tagged_logs = proxy_logs.selectExpr(
        "*",
        f"IF({is_event(UPGRADED)}, {_upgrade_struct_expr(target_expr)}, NULL) AS upgrade",
    )
    timeline = with_running_values(
        tagged_logs,
        ["proxy_address"],
        LOG_KEY,
        in_force=last_non_null_before("upgrade"),
    )
    delegated = timeline.where(_IS_DELEGATED).selectExpr(
        "*", "in_force.target AS implementation", f"{first_topic('topics')} AS sig_hash"
    )
    decoded = _decode_delegated(delegated, EVENT, registry, upgrades)
    return decoded.select(
        "proxy_address", *LOG_KEY, "implementation", "signature", "args_json"
    )


def proxy_calls(calls: DataFrame, logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Decode calls to each proxy with its implementation's ABI, deduplicated by function and transaction.

    The source tables do not order calls relative to logs within a block, so an upgrade takes effect
    from the next block.
    """
    upgrades = checkpoint(extract_upgrades(logs))
    upgrade_rows = upgrades.selectExpr(
        "proxy_address AS contract_address",
        *LOG_KEY,
        f"{_upgrade_struct_expr('target')} AS upgrade",
    )
    calls_to_proxies = filter_by_addresses(with_route_key(calls), upgrade_rows)
    deduplicated = deduplicate_calls(calls_to_proxies, ROUTE_KEY).selectExpr(
        "*", "txn_block_number AS block_number"
    )

    # Calls have a null log_index, so they sort before any upgrades in the same block.
    timeline = deduplicated.unionByName(upgrade_rows, allowMissingColumns=True)
    timeline = with_running_values(
        timeline,
        ["contract_address"],
        LOG_KEY,
        in_force=last_non_null_before("upgrade"),
    )
    delegated = timeline.where(_IS_DELEGATED).selectExpr(
        "*", "in_force.target AS implementation"
    )
    decoded = _decode_delegated(delegated, FUNCTION, registry, upgrades)
    return decoded.selectExpr(
        *CALL_METADATA_COLUMNS, "implementation", "signature", "args_json"
    )


def _pointer_jump(paths: Lookup) -> DataFrame:
    """Extend each unresolved path with its target's full path, or mark it resolved if the target is not a proxy."""
    extended = (
        paths.select(
            "proxy_address AS target", "struct(target, hops, is_closed) AS onward"
        )
        .join(paths.rows.where("NOT is_closed"), ["target"], "left")
        .selectExpr(
            "proxy_address",
            "direct_target",
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.is_closed, true) AS is_closed",
        )
    )
    return paths.rows.where("is_closed").unionByName(extended)


def resolve_proxies(logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Follow each proxy's latest target to the first non-proxy contract, or detect a cycle.

    Pointer jumping doubles the path length on each iteration, so a chain of n proxies takes about
    log2(n) joins. Once an iteration resolves no new paths, all remaining paths lead to cycles.
    """
    latest_upgrades = checkpoint(
        first_per_key(
            extract_upgrades(logs),
            ["proxy_address"],
            "block_number DESC, log_index DESC",
        )
    )
    proxies = Lookup.of(
        latest_upgrades.selectExpr("proxy_address AS target", "true AS is_proxy")
    )
    paths = proxies.join(latest_upgrades, ["target"], "left").selectExpr(
        "proxy_address",
        "target AS direct_target",
        "target",
        "1L AS hops",
        "is_proxy IS NULL AS is_closed",
    )
    prev_unresolved_count = None
    while True:
        paths, observation = observe(
            paths, open="count_if(NOT is_closed)", size=size_in_bytes(paths.columns)
        )
        paths = materialize_to_parquet(paths)
        if observation.get["open"] in (0, prev_unresolved_count):
            break
        paths = _pointer_jump(Lookup(paths, observation.get["size"]))
        prev_unresolved_count = observation.get["open"]

    targets_with_abi = get_addresses_with_abi(
        parsed_registry(
            filter_by_addresses(
                registry, paths.selectExpr("target AS contract_address")
            )
        )
    )
    return (
        Lookup.of(
            targets_with_abi.selectExpr("contract_address AS target", "true AS known")
        )
        .join(paths, ["target"], "left")
        .selectExpr(
            "proxy_address",
            "direct_target",
            "IF(is_closed, target, NULL) AS final_target",
            "IF(is_closed, hops, NULL) AS hops",
            "NOT is_closed AS is_loop",
            "is_closed AND known IS NOT NULL AS has_abi",
        )
    )
