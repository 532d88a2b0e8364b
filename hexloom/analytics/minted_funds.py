"""Trace minted tokens through the temporal transfer graph. Each iteration is materialized to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.analytics.standards import TRANSFER, ZERO_ADDRESS
from hexloom.operators.events import distinct_logs, decode_well_formed_events
from hexloom.operators.lookup import Lookup
from hexloom.operators.ordering import last_non_null_before, with_running_values
from hexloom.sources.stored import StoredTable
from hexloom.sources.workspace import new_scratch_path, observe, materialize_to_parquet

_WALLET_KEY = ["token", "wallet"]


def _build_transfer_edges(logs: DataFrame) -> DataFrame:
    """Build an edge from ``sender`` to ``wallet`` for each transfer, excluding burns and zero amounts.

    ``departs`` and ``arrives`` are the edge's start and end log positions, and ``length`` is the
    number of transfers it represents.
    """
    value_transfers = decode_well_formed_events(logs, TRANSFER).where(
        f"inp_value != '0' AND inp_to != '{ZERO_ADDRESS}'"
    )
    transfers = distinct_logs(
        value_transfers, ["address AS token", "inp_from AS sender", "inp_to AS wallet"]
    )
    position_expr = "struct(block_number, log_index)"
    return transfers.selectExpr(
        *_WALLET_KEY,
        "sender",
        f"{position_expr} AS departs",
        f"{position_expr} AS arrives",
        "1L AS length",
    )


def _extend_edges(edges: DataFrame, edges_to_relays: DataFrame) -> DataFrame:
    """Merge each edge leaving a relay with that relay's latest earlier incoming edge, or drop it if there is none."""
    outgoing = edges.where("from_relay").selectExpr(
        "*", "sender AS relay", "departs AS moment", "false AS is_feeder"
    )
    incoming = edges_to_relays.selectExpr(
        "token",
        "wallet AS relay",
        "arrives AS moment",
        "true AS is_feeder",
        "struct(arrives, departs, sender, length, from_relay) AS feeder",
    )
    timeline = outgoing.unionByName(incoming, allowMissingColumns=True)
    paired = with_running_values(
        timeline,
        ["token", "relay"],
        ["moment", "is_feeder"],
        before=last_non_null_before("feeder"),
    )
    extended = paired.where("NOT is_feeder AND before IS NOT NULL").selectExpr(
        *_WALLET_KEY,
        "before.sender",
        "before.departs",
        "arrives",
        "length + before.length AS length",
        "to_relay",
        "before.from_relay",
    )
    return edges.where("NOT from_relay").unionByName(extended)


def _compress_relay_chains(edges: DataFrame) -> DataFrame:
    """Extend each edge backwards through *relays*: wallets with exactly one distinct sender.

    Funds often pass through thousands of relays. A relay chain has only one path, so pointer jumping
    can double the length of its edges on each iteration, whereas a graph search would need one
    iteration per wallet.
    """
    edges = materialize_to_parquet(edges)
    has_one_sender = F.expr("min(sender) = max(sender) AS is_relay")
    relays = Lookup.of(
        edges.groupBy(*_WALLET_KEY).agg(has_one_sender).where("is_relay")
    )
    for endpoint_col, flag_col in ("wallet", "to_relay"), ("sender", "from_relay"):
        relay_flags = relays.select(
            "token", f"wallet AS {endpoint_col}", f"is_relay AS {flag_col}"
        ).as_peer(expects_skew=True)
        edges = relay_flags.join(edges, ["token", endpoint_col], "left").fillna(
            False, flag_col
        )
    edges = materialize_to_parquet(edges)
    edges_to_relays = edges.where("to_relay")
    while not edges_to_relays.where("from_relay").isEmpty():
        edges_to_relays = materialize_to_parquet(
            _extend_edges(edges_to_relays, edges_to_relays)
        )
    return edges_to_relays.unionByName(
        _extend_edges(edges.where("NOT to_relay"), edges_to_relays)
    ).drop("to_relay", "from_relay")


def _filter_pareto_optimal(arrivals: DataFrame) -> DataFrame:
    """Keep each new arrival unless another path reaches the same wallet no later and in no more hops."""
    # Arrivals are first reduced to one per hop count, so window partitions stay small even for high-degree wallets.
    fewer_hops_window = "PARTITION BY token, wallet ORDER BY hops ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        arrivals.groupBy(*_WALLET_KEY, "hops")
        .agg(F.expr("min(struct(arrives, is_new)) AS best"))
        .selectExpr(
            *_WALLET_KEY,
            "hops",
            "best.*",
            f"min(best.arrives) OVER ({fewer_hops_window}) AS rival",
        )
        .where("is_new AND (rival IS NULL OR arrives < rival)")
        .drop("is_new", "rival")
    )


def reach_of_mints(logs: DataFrame) -> DataFrame:
    """Return the wallets reachable from a mint through transfers in chain order.

    ``hops`` is the minimum number of transfers after the mint, and ``first_block`` is the block of
    the earliest arrival. The search keeps every arrival that is Pareto-optimal in hops and time,
    since an earlier arrival can be followed by more of the wallet's outgoing transfers. Each
    iteration stores only the new arrivals and expands them along edges that depart later.
    """
    edges = materialize_to_parquet(_compress_relay_chains(_build_transfer_edges(logs)))
    visited = StoredTable(
        logs.sparkSession, new_scratch_path(logs.sparkSession, "reached")
    )
    mint_edges = edges.where(f"sender = '{ZERO_ADDRESS}'")
    arrivals = mint_edges.selectExpr(
        *_WALLET_KEY, "length - 1 AS hops", "arrives", "true AS is_new"
    )
    while True:
        optimal_arrivals, observation = observe(
            _filter_pareto_optimal(arrivals), earliest="min(arrives.block_number)"
        )
        frontier = Lookup.of(optimal_arrivals)
        visited.append(frontier.rows)
        if not frontier.size:
            break
        senders = frontier.select(
            "token", "wallet AS sender", "hops", "arrives AS since"
        )
        later_edges = edges.where(
            F.col("departs.block_number") >= observation.get["earliest"]
        )
        candidates = senders.join(later_edges, ["token", "sender"]).where(
            "since < departs"
        )
        candidates = Lookup.of(
            candidates.selectExpr(
                *_WALLET_KEY, "hops + length AS hops", "arrives", "true AS is_new"
            )
        )
        existing_arrivals = candidates.prune(visited.read(), _WALLET_KEY)
        arrivals = candidates.rows.unionByName(
            existing_arrivals.withColumn("is_new", F.lit(False))
        )
    return (
        visited.read()
        .groupBy(*_WALLET_KEY)
        .agg(
            F.expr("min(hops) AS hops"),
            F.expr("min(arrives.block_number) AS first_block"),
        )
    )
