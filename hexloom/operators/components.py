"""Connected components of a graph stored as an edge list."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.operators.lookup import HOT_KEY_SETTING, Lookup, get_setting
from hexloom.sources.workspace import observe, materialize_to_parquet

_LEADER_HOPS = 4


def _replace_with_leaders(leaders: Lookup, df: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    lookup = leaders.select(f"node AS {column}", "leader AS _leader").as_peer(
        expects_skew=True
    )
    select_exprs = [
        f"coalesce(_leader, {name}) AS {name}" if name == column else name
        for name in df.columns
    ]
    return lookup.join(df, [column], "left").selectExpr(*select_exprs)


def _select_leaders(edges: DataFrame) -> Lookup:
    """Select each node's leader: the node with the lowest hash among itself and its neighbours."""
    adjacency = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, other)"
    )
    leader_expr = "least(min(struct(xxhash64(other), other AS id)), struct(xxhash64(node), node AS id)).id"
    return Lookup.of(adjacency.groupBy("node").agg(F.expr(f"{leader_expr} AS leader")))


def _compose_leaders(base: Lookup, *mappings: Lookup) -> Lookup:
    """Resolve the leader of each node in ``base`` by applying ``mappings`` in order."""
    return Lookup.of(
        reduce(
            lambda df, leaders: _replace_with_leaders(leaders, df, "leader"),
            mappings,
            base.rows,
        )
    )


def _find_leaders_by_union_find(edges: DataFrame) -> Lookup:
    """Find component leaders with union-find in a single task. The graph must be small."""

    def union_find(batches):
        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        graph = pa.Table.from_batches(batches)
        for source, target in zip(*graph.to_pydict().values()):
            parents[find_root(source)] = find_root(target)
        yield pa.record_batch(
            [list(parents), list(map(find_root, parents))], graph.schema
        )

    return Lookup.of(
        edges.coalesce(1).mapInArrow(union_find, edges.schema).toDF("node", "leader")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the ``(source, target)`` edges to a ``leader``, the representative of its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): nodes are merged into their leaders
    until no edges remain. Each iteration shrinks the graph by a constant factor, so even a long path
    takes a logarithmic number of iterations, and high-degree nodes are only ever aggregated. Once the
    contracted graph has at most ``spark.hexloom.hotKeyRows`` edges, a single-task union-find replaces
    the remaining iterations.
    """
    edges, levels = materialize_to_parquet(edges), []
    while True:
        # Pointer jumping to the leader's leader costs a join on nodes but saves full passes over the edges.
        levels.append(_compose_leaders(*[_select_leaders(edges)] * _LEADER_HOPS))
        contracted = _replace_with_leaders(
            levels[-1], _replace_with_leaders(levels[-1], edges, "source"), "target"
        ).where("source != target")
        undirected = contracted.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        edges, metrics = observe(undirected.distinct(), edges="count(*)")
        edges = materialize_to_parquet(edges)
        if metrics.get["edges"] <= get_setting(edges, HOT_KEY_SETTING):
            break
    if metrics.get["edges"]:
        levels.append(_find_leaders_by_union_find(edges))
    return reduce(
        lambda acc, level: _compose_leaders(level, acc), reversed(levels)
    ).rows
