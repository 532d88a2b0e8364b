"""Measure gaps in ABI registry coverage and decode with other contracts' ABIs as a fallback."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.functions.text import first_topic, has_event_hash
from hexloom.operators.calls import (
    CALL_METADATA_COLUMNS,
    filter_function_calls,
    deduplicate_calls,
    traces_to_calls,
    with_route_key,
)
from hexloom.operators.catalog import build_catalog
from hexloom.operators.decoding import decode_json_arguments, with_layout
from hexloom.operators.definition import EVENT, FUNCTION
from hexloom.operators.events import (
    EVENT_SHAPE_COLUMNS,
    LOG_KEY,
    distinct_logs,
    route_logs,
)
from hexloom.operators.lookup import Lookup
from hexloom.operators.ordering import first_per_key, number_rows
from hexloom.operators.registry import get_addresses_with_abi
from hexloom.operators.routing import ROUTE_KEY
from hexloom.operators.selection import DEFAULT_MIN_LOGS
from hexloom.operators.supersets import find_smallest_supersets
from hexloom.sources.workspace import checkpoint


def compute_decoding_coverage(
    logs: DataFrame,
    registry: DataFrame,
    manifest: DataFrame,
    min_logs: int = DEFAULT_MIN_LOGS,
) -> DataFrame:
    """Return decoded, malformed and unmatched log counts and a publication status for each emitting contract."""
    manifest = checkpoint(manifest)
    # Views share an address and hash only when one ABI repeats an event, so the window partitions are tiny.
    route_window = f"OVER (PARTITION BY {', '.join(ROUTE_KEY)})"
    flags = [
        f"count(*) {route_window} > 1 AS is_shared",
        f"view_name = min(view_name) {route_window} AS is_first",
    ]
    routes = Lookup.of(
        with_layout(manifest.where(f"kind = '{EVENT}'"), EVENT, [*ROUTE_KEY, *flags])
    )

    # A log that matches several views gets its own group. All others are pre-aggregated before the shuffle.
    group_key_expr = (
        "IF(is_shared, array(block_number, log_index), array(bigint(decode_error)))"
    )
    classified = (
        decode_json_arguments(route_logs(logs, routes, "left"), EVENT)
        .groupBy(
            "contract_address",
            F.expr("layout IS NOT NULL AS is_matched"),
            F.expr(group_key_expr),
        )
        .agg(
            F.expr("count_if(is_first IS NOT FALSE) AS logs"),
            F.expr("bool_and(decode_error) AS is_malformed"),
        )
    )
    counts = classified.groupBy("contract_address").agg(
        F.expr("sum(logs) AS log_count"),
        F.expr("sum(IF(is_matched AND NOT is_malformed, logs, 0)) AS decoded_logs"),
        F.expr("sum(IF(is_matched AND is_malformed, logs, 0)) AS malformed_logs"),
        F.expr("sum(IF(is_matched, 0, logs)) AS unmatched_logs"),
    )
    registered = (
        registry.selectExpr("contract_address", "false AS has_view")
        .unionByName(manifest.selectExpr("contract_address", "true AS has_view"))
        .groupBy("contract_address")
        .agg(F.expr("bool_or(has_view) AS has_view"))
    )
    return counts.join(registered, "contract_address", "left").selectExpr(
        "contract_address",
        f"""CASE WHEN has_view IS NULL THEN 'no_abi'
                 WHEN log_count < {min_logs} THEN 'below_threshold'
                 WHEN NOT has_view THEN 'unusable_abi'
                 ELSE 'published' END AS status""",
        *counts.columns[1:],
        "decoded_logs / log_count AS coverage",
    )


def hash_uses(logs: DataFrame, traces: DataFrame) -> DataFrame:
    """Return one row per occurrence of an event hash in a log or a function selector in a trace."""
    events = logs.where(has_event_hash("topics")).selectExpr(
        f"'{EVENT}' AS kind",
        f"{first_topic('topics')} AS sig_hash",
        "address AS contract_address",
        "block_number",
    )
    calls = filter_function_calls(traces_to_calls(traces)).selectExpr(
        f"'{FUNCTION}' AS kind",
        "selector AS sig_hash",
        "contract_address",
        "txn_block_number AS block_number",
    )
    return events.unionByName(calls)


def find_unknown_hashes(
    logs: DataFrame, traces: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return observed hashes that no valid ABI declares, ranked by usage count within each kind."""
    usage_stats = (
        hash_uses(logs, traces)
        .groupBy("kind", "sig_hash")
        .agg(
            F.expr("count(*) AS use_count"),
            F.expr("count(DISTINCT contract_address) AS contract_count"),
            F.expr("min(block_number) AS first_block"),
        )
    )
    unknown = usage_stats.join(
        catalog.select("kind", "sig_hash").distinct(), ["kind", "sig_hash"], "left_anti"
    )
    return number_rows(
        unknown, [F.desc("use_count"), "sig_hash"], "use_rank", within=["kind"]
    )


def _build_fallback_lookup(
    parsed_abis: DataFrame, kind: str, join_key: list[str]
) -> Lookup:
    """Build a lookup from each join key value to the most widely declared definition and its decoding layout."""
    candidates = (
        build_catalog(parsed_abis)
        .where(f"kind = '{kind}'")
        .groupBy("sig_hash", "signature", "inputs_json", "inputs")
        .agg(F.expr("count(DISTINCT contract_address) AS donor_count"))
        .selectExpr(
            "*", "size(filter(inputs, input -> input.indexed)) AS indexed_count"
        )
    )
    most_common = first_per_key(
        candidates, join_key, "donor_count DESC, inputs_json, signature"
    )
    return Lookup.of(
        with_layout(most_common, kind, [*join_key, "signature", "donor_count"])
    )


def _filter_without_abi(df: DataFrame, parsed_abis: DataFrame) -> DataFrame:
    return Lookup.of(get_addresses_with_abi(parsed_abis)).join(
        df, ["contract_address"], "left_anti"
    )


def decode_with_fallback_events(logs: DataFrame, parsed_abis: DataFrame) -> DataFrame:
    """Decode the logs of contracts without a valid ABI.

    Each log falls back to the most widely declared event with the same hash and topic count.
    """
    parsed_abis = checkpoint(parsed_abis)
    join_key = ["sig_hash", "indexed_count"]
    logs_without_abi = _filter_without_abi(
        logs.withColumnRenamed("address", "contract_address"), parsed_abis
    )
    keyed_logs = distinct_logs(
        logs_without_abi, ["contract_address", "topics", "data"]
    ).selectExpr("*", *EVENT_SHAPE_COLUMNS)
    routed = _build_fallback_lookup(parsed_abis, EVENT, join_key).join(
        keyed_logs, join_key, skew_by=logs.selectExpr(*EVENT_SHAPE_COLUMNS)
    )
    return decode_json_arguments(routed, EVENT).select(
        "contract_address", *LOG_KEY, "signature", "donor_count", "args_json"
    )


def decode_with_fallback_functions(
    calls: DataFrame, parsed_abis: DataFrame
) -> DataFrame:
    """Decode calls to contracts without a valid ABI, deduplicated by function and transaction.

    Each call falls back to the most widely declared function with the same selector.
    """
    parsed_abis = checkpoint(parsed_abis)
    join_key = ["sig_hash"]
    keyed_calls = with_route_key(calls)
    deduplicated = deduplicate_calls(
        _filter_without_abi(keyed_calls, parsed_abis), ROUTE_KEY
    )
    routed = _build_fallback_lookup(parsed_abis, FUNCTION, join_key).join(
        deduplicated, join_key, skew_by=keyed_calls.select(*join_key)
    )
    return decode_json_arguments(routed, FUNCTION).selectExpr(
        *CALL_METADATA_COLUMNS, "signature", "donor_count", "args_json"
    )


def suggest_fallback_abis(
    logs: DataFrame, traces: DataFrame, parsed_abis: DataFrame
) -> DataFrame:
    """For each contract without a valid ABI, find the smallest registered one covering all its observed hashes."""
    parsed_abis = checkpoint(parsed_abis)
    observed = _filter_without_abi(
        hash_uses(logs, traces.where("error IS NULL")).select(*ROUTE_KEY).distinct(),
        parsed_abis,
    )
    declared = build_catalog(parsed_abis).select(*ROUTE_KEY).distinct()
    matches = find_smallest_supersets(
        observed.toDF("owner", "item"), declared.toDF("owner", "item")
    )
    return matches.toDF(
        "contract_address", "observed_hashes", "donor_address", "donor_hashes"
    )
