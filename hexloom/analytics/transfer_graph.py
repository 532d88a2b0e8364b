"""Graph analytics on token transfers: connected components and PageRank of wallets.

Every iteration is checkpointed to shared storage, so lineage stays short and losing an executor
recomputes at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.analytics.standards import TRANSFER, ZERO_ADDRESS
from hexloom.operators.components import find_connected_components
from hexloom.operators.events import decode_well_formed_events
from hexloom.operators.lookup import Lookup
from hexloom.sources.workspace import checkpoint, observe, materialize_to_parquet

# To limit skew, a wallet with a higher out-degree than this has its edges salted across several tasks.
_EDGES_PER_SHARD = 50_000


def build_payment_edges(logs: DataFrame) -> DataFrame:
    """Return the distinct ``(source, target)`` pairs of token transfers, excluding mints and burns."""
    edges = decode_well_formed_events(logs, TRANSFER).selectExpr(
        "inp_from AS source", "inp_to AS target"
    )
    return edges.where(f"'{ZERO_ADDRESS}' NOT IN (source, target)").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``wallet`` with the lowest address in its connected component and the component's size."""
    labels = find_connected_components(edges)
    components = labels.groupBy("leader").agg(
        F.expr("min(node) AS component"), F.expr("count(*) AS component_size")
    )
    labelled_nodes = (
        Lookup.of(components).as_peer(expects_skew=True).join(labels, ["leader"])
    )
    return labelled_nodes.selectExpr("node AS wallet", "component", "component_size")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each wallet's PageRank ``score`` and degrees over distinct edges, ignoring self-loops.

    A score is a ``base_score`` common to all wallets plus the inflow from incoming edges. Only the inflow
    is iterated. Scores sum to 1, so the rank not propagated along edges determines the next base score.
    The edges are partitioned once, and only the inflows are reshuffled.
    """
    edges = checkpoint(edges.where("source != target"))
    degrees = (
        edges.selectExpr("stack(2, source, true, target, false) AS (wallet, is_source)")
        .groupBy("wallet")
        .agg(
            F.expr("count_if(NOT is_source) AS in_degree"),
            F.expr("count_if(is_source) AS out_degree"),
        )
    )
    wallets = Lookup.of(
        degrees.selectExpr(
            "*",
            "monotonically_increasing_id() AS id",
            f"int(out_degree DIV {_EDGES_PER_SHARD} + 1) AS shards",
        )
    )
    wallet_count = max(wallets.rows.count(), 1)
    out_edges = wallets.join(
        edges.withColumnRenamed("source", "wallet"), ["wallet"]
    ).selectExpr(
        "id AS source",
        "pmod(hash(target), shards) AS shard",
        "1 / out_degree AS weight",
        "target AS wallet",
    )
    links = wallets.join(out_edges, ["wallet"]).select(
        "source", "shard", "weight", "id", "shards"
    )
    links = materialize_to_parquet(links)
    shuffle_partitions = int(
        edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(links.count() // _EDGES_PER_SHARD + 1, shuffle_partitions)
    links = links.repartition(num_partitions, "source", "shard").persist()

    base_score = 1 / wallet_count
    inflows = wallets.rows.selectExpr("id", "shards", "0D AS inflow")
    try:
        for _ in range(iterations):
            replicated_inflows = inflows.selectExpr(
                "id AS source", "explode(sequence(0, shards - 1)) AS shard", "inflow"
            )
            next_inflows = (
                links.join(
                    replicated_inflows.hint("shuffle_hash"), ["source", "shard"], "left"
                )
                .groupBy("id", "shards")
                .agg(
                    F.expr(
                        f"{damping!r}D * sum(({base_score!r}D + coalesce(inflow, 0)) * weight) AS inflow"
                    )
                )
            )
            next_inflows, observation = observe(
                next_inflows, total="coalesce(sum(inflow), 0)"
            )
            inflows = checkpoint(next_inflows)
            base_score = (1 - observation.get["total"]) / wallet_count
    finally:
        links.unpersist()
    return wallets.rows.join(inflows.select("id", "inflow"), "id", "left").selectExpr(
        "wallet",
        f"{base_score!r}D + coalesce(inflow, 0) AS score",
        "in_degree",
        "out_degree",
    )
