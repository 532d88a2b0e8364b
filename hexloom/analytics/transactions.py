"""Transaction-level analytics: summaries, failure rates and consistency checks across the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.functions.text import selector
from hexloom.operators.calls import (
    TRANSACTION_KEY,
    route_calls,
    traces_to_calls,
    transactions_to_calls,
)
from hexloom.operators.definition import EVENT, FUNCTION
from hexloom.operators.events import route_logs
from hexloom.operators.lookup import Lookup
from hexloom.operators.routing import ROUTE_KEY
from hexloom.sources.raw import Chain
from hexloom.sources.workspace import checkpoint

_LOGS_PER_CHUNK = 4096


def find_inconsistencies(chain: Chain) -> DataFrame:
    """Return inconsistencies between the raw tables, one row per transaction hash and ``problem``.

    The problems are ``no_transaction``, ``no_trace``, ``several_blocks`` (caused by a fork) and
    ``no_matching_trace``. They lead to incorrect success flags or duplicate calls.
    """
    call_columns = ["to_address", "unhex(sha2(input, 256)) AS input_digest"]
    source_records = (
        chain.transactions.selectExpr(
            "hash AS txn_hash", "'transaction' AS source", "block_number", *call_columns
        )
        .union(
            chain.traces.selectExpr(
                "transaction_hash", "'trace'", "block_number", *call_columns
            )
        )
        .union(
            chain.logs.selectExpr(
                "transaction_hash", "'log'", "block_number", "NULL", "NULL"
            )
        )
        .where("txn_hash IS NOT NULL")
    )
    call_stats = source_records.groupBy("txn_hash", "to_address", "input_digest").agg(
        *(
            F.expr(f"count_if(source = '{source}') AS {source}s")
            for source in ("transaction", "trace", "log")
        ),
        F.expr("min(block_number) AS first_block"),
        F.expr("max(block_number) AS last_block"),
    )
    problems_expr = """array_compact(array(
        IF(sum(transactions) = 0, 'no_transaction', NULL),
        IF(sum(traces) = 0, 'no_trace', NULL),
        IF(min(first_block) < max(last_block), 'several_blocks', NULL),
        IF(sum(transactions) > 0 AND sum(traces) > 0 AND NOT bool_or(transactions > 0 AND traces > 0),
           'no_matching_trace', NULL)))"""
    transaction_stats = call_stats.groupBy("txn_hash").agg(
        F.expr(f"{problems_expr} AS problems"),
        F.expr("sum(logs) AS log_rows"),
        F.expr("sum(traces) AS trace_rows"),
        F.expr("min(first_block) AS first_block"),
    )
    return transaction_stats.selectExpr(
        "txn_hash",
        "explode(problems) AS problem",
        "log_rows",
        "trace_rows",
        "first_block",
    )


def compute_failure_rates(calls: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compute each published function's failure rate, counted by transaction, and its most frequent error."""
    view_keys = ["view_name", "signature"]
    routes = Lookup.of(
        manifest.where(f"kind = '{FUNCTION}'").select(*ROUTE_KEY, *view_keys)
    )
    counts_by_error = (
        route_calls(calls, routes)
        .groupBy(*view_keys, "error")
        .agg(F.expr("count(*) AS calls"))
    )
    failed_count_expr = "sum(IF(error IS NULL, 0, calls))"
    return counts_by_error.groupBy(*view_keys).agg(
        F.expr("sum(calls) AS call_count"),
        F.expr(f"{failed_count_expr} AS failed_calls"),
        F.expr(f"{failed_count_expr} / sum(calls) AS failure_rate"),
        F.expr(
            "min(IF(error IS NULL, NULL, struct(-calls, error))).error AS top_error"
        ),
    )


def _names(manifest: DataFrame, kind: str) -> Lookup:
    return Lookup.of(
        manifest.where(f"kind = '{kind}'")
        .groupBy(*ROUTE_KEY)
        .agg(F.min("name").alias("name"))
    )


def _collect_event_sequences(logs: DataFrame, name_lookup: Lookup) -> DataFrame:
    """Collect each transaction's event names in log order.

    Logs are first aggregated in bounded chunks, which spreads a very large transaction across tasks.
    The final aggregation only concatenates the per-chunk strings into one row per transaction.
    """
    named_logs = route_logs(logs, name_lookup, "left").selectExpr(
        "transaction_hash AS txn_hash",
        "block_number",
        "log_index",
        "coalesce(name, '?') AS name",
    )
    chunks = named_logs.groupBy(
        "txn_hash", "block_number", F.expr(f"log_index DIV {_LOGS_PER_CHUNK} AS chunk")
    ).agg(F.expr("sort_array(collect_set(struct(log_index, name))) AS logs"))
    chunk_strings_expr = "sort_array(collect_list(struct(block_number, chunk, array_join(logs.name, ',') AS text))).text"
    sequences = chunks.groupBy("txn_hash").agg(
        F.expr("sum(size(logs)) AS log_count"),
        F.expr(f"array_join({chunk_strings_expr}, ',') AS event_names"),
    )
    logs_by_transaction = logs.groupBy(F.expr("transaction_hash AS txn_hash"))
    return sequences.join(
        logs_by_transaction.agg(F.expr("count(DISTINCT address) AS contract_count")),
        "txn_hash",
    )


def describe_transactions(chain: Chain, manifest: DataFrame) -> DataFrame:
    """Summarize each transaction with the function it called, its success flag and its events in order."""
    manifest = checkpoint(manifest.select("kind", *ROUTE_KEY, "name"))
    call_columns = [
        "contract_address",
        f"{selector('input')} AS sig_hash",
        *TRANSACTION_KEY,
    ]
    direct_calls = (
        transactions_to_calls(chain.transactions).selectExpr(*call_columns).distinct()
    )
    failed_calls = (
        traces_to_calls(chain.traces)
        .where("error IS NOT NULL")
        .selectExpr(*call_columns, "true AS failed")
        .distinct()
    )
    named_calls = _names(manifest, FUNCTION).join(
        direct_calls.join(failed_calls, direct_calls.columns, "left"), ROUTE_KEY, "left"
    )
    return named_calls.join(
        _collect_event_sequences(chain.logs, _names(manifest, EVENT)),
        "txn_hash",
        "left",
    ).selectExpr(
        "txn_hash",
        "name AS function_name",
        "IF(name IS NULL, NULL, failed IS NULL) AS success",
        "coalesce(log_count, 0) AS log_count",
        "coalesce(contract_count, 0) AS contract_count",
        "coalesce(event_names, '') AS event_names",
    )
