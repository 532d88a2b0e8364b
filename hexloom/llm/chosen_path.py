"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a *signature* of MinHash tokens. For each branch, a tree node samples a few
signature positions and routes its members to a child by hashing their tokens at those positions.
Similar sets often reach the same nodes, while dissimilar ones separate quickly. The members of a small
node are compared exhaustively, and a large node is split again.

Splitting does not separate near-duplicates, however many there are. A node's size is therefore measured
by its *outsiders*: the members not yet known to belong to its largest group. Nodes are partitioned into
*tiles* of bounded size, in which signatures are compared without materializing a row per pair.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.llm.batches import (
    to_list_array,
    flatten_lists,
    concat_ranges,
    find_run_starts,
    rebatch_by_key,
)
from hexloom.llm.frames import materialize, materialize_with_count

_ROWS_PER_BATCH = 2048
_PAIRS_PER_BATCH = 4096


@dataclass(frozen=True)
class ForestConfig:
    """Tree shape and tree count needed to find a pair at the similarity ``threshold`` with probability ``recall``."""

    threshold: float = 0.75
    recall: float = 0.999
    tokens: int = 128
    tokens_per_branch: int = 4
    depth: int = 3
    tile_size: int = 256

    def __post_init__(self):
        if not (0.3 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must be from 0.3 to 1, and the recall between 0 and 1"
            )

    def _chance_of(self, agreement: int) -> float:
        """Return the probability that a pair at the threshold has exactly ``agreement`` matching tokens."""
        disagreement = self.tokens - agreement
        return (
            math.comb(self.tokens, agreement)
            * self.threshold**agreement
            * (1 - self.threshold) ** disagreement
        )

    @property
    def min_agreement(self) -> int:
        """Minimum matching tokens for a candidate pair. This filter uses up to 10% of the false negative budget."""
        cdf = accumulate(map(self._chance_of, range(self.tokens + 1)))
        return next(
            agreement
            for agreement, prob in enumerate(cdf)
            if prob > (1 - self.recall) / 10
        )

    @property
    def branches(self) -> int:
        """Branches per node, chosen so that a pair at the threshold shares two children on average."""
        return round(2 / self.threshold**self.tokens_per_branch)

    @property
    def trees(self) -> int:
        """Minimum number of trees that achieves the target recall, even for a pair compared only at maximum depth."""

        def miss_probability(agreement: int) -> float:
            path_prob = collision_prob = (
                agreement / self.tokens
            ) ** self.tokens_per_branch
            for _ in range(1, self.depth):
                path_prob = collision_prob * (1 - (1 - path_prob) ** self.branches)
            return 1 - path_prob

        cases = [
            (self._chance_of(agreement), miss_probability(agreement))
            for agreement in range(self.min_agreement, self.tokens + 1)
        ]
        return next(
            n
            for n in count(1)
            if sum(prob * (1 - miss_prob**n) for prob, miss_prob in cases)
            >= self.recall
        )


def _expand_to_children(
    members: DataFrame, n_branches: int, forest: ForestConfig
) -> DataFrame:
    """Explode each row of ``node`` and ``signature`` into one row per branch, assigned to a child node."""
    position_exprs = (
        f"pmod(hash(node, branch, {i}), {forest.tokens})"
        for i in range(forest.tokens_per_branch)
    )
    child_expr = f"xxhash64(node, branch, {', '.join(f'signature[{position}]' for position in position_exprs)}) AS node"
    exploded = members.selectExpr("*", f"explode(sequence(1, {n_branches})) AS branch")
    return exploded.selectExpr(child_expr, "* EXCEPT (node, branch, signature)")


def assign_initial_nodes(signatures: DataFrame, forest: ForestConfig) -> DataFrame:
    """Return each ``id`` with its first ``node`` in every tree and that node's ``size``, excluding singleton nodes."""
    members = _expand_to_children(
        signatures.selectExpr("0L AS node", "id", "signature"), forest.trees, forest
    )
    shared_nodes = materialize(
        members.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    )
    return materialize(members.join(shared_nodes, "node"))


def _find_similar_pairs(
    tiles: pa.RecordBatch, min_agreement: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return target indices, probe indices and matching token counts for similar cross-group pairs in each tile."""
    ids, groups, is_probe, is_target, is_outsider = (
        tiles[name].to_numpy(zero_copy_only=False)
        for name in ("id", "group", "is_probe", "is_target", "is_outsider")
    )
    signatures = flatten_lists(tiles["signature"]).reshape(len(tiles), -1)
    tile_starts = find_run_starts(tiles["tile"].to_numpy())
    targets = np.flatnonzero(is_target)
    tile_indices = np.searchsorted(tile_starts, targets, "right") - 1
    n_probes = np.add.reduceat(is_probe, tile_starts, dtype=np.int64)[tile_indices]
    targets = np.repeat(targets, n_probes)
    probes = concat_ranges(tile_starts[tile_indices], n_probes)

    # A pair of outsiders appears in both orders, so compare only one of them.
    should_compare = (groups[targets] != groups[probes]) & (
        ~is_outsider[targets] | (ids[probes] < ids[targets])
    )
    targets = targets[should_compare]
    probes = probes[should_compare]
    agreement = np.empty(len(targets), np.int64)
    for start in range(0, len(targets), _PAIRS_PER_BATCH):
        chunk = slice(start, start + _PAIRS_PER_BATCH)
        agreement[chunk] = (
            signatures[targets[chunk]] == signatures[probes[chunk]]
        ).sum(axis=1, dtype=np.int16)
    is_similar = agreement >= min_agreement
    return targets[is_similar], probes[is_similar], agreement[is_similar]


def _find_best_matches_in_tiles(
    min_agreement: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, "tile", _ROWS_PER_BATCH):
        targets, probes, agreement = _find_similar_pairs(tiles, min_agreement)
        ids = tiles["id"].to_numpy()
        for rows, partners in (targets, probes), (probes, targets):
            order = np.lexsort((-agreement, rows))
            best = order[find_run_starts(rows[order])]
            yield pa.record_batch(
                {
                    "id": ids[rows[best]],
                    "partner": ids[partners[best]],
                    "agreement": agreement[best],
                }
            )


def _find_all_matches_in_tiles(
    min_agreement: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, "tile", _ROWS_PER_BATCH):
        targets, probes, _ = _find_similar_pairs(tiles, min_agreement)
        starts = find_run_starts(targets)
        partners = to_list_array(
            tiles["id"].take(probes), np.diff(starts, append=len(targets))
        )
        yield tiles.select(["id", "probe_slice"]).take(targets[starts]).append_column(
            "partners", partners
        )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", F.desc("is_probe"))


def find_nearest_candidates(
    nodes: DataFrame, signatures: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Return a sparse initial set of candidates, as ``id`` and ``partners``, that connects most near-duplicates.

    Each set is paired with its most similar lower-id and higher-id neighbors among those that share a tile with it.
    """
    tiles = nodes.join(signatures, "id").selectExpr(
        f"xxhash64(node, pmod(xxhash64(node, id), ceil(size / {forest.tile_size}))) AS tile",
        "id",
        "signature",
        "id AS group",
        "true AS is_probe",
        "true AS is_target",
        "true AS is_outsider",
    )
    tile_matches = _partition_by_tile(tiles).mapInArrow(
        partial(_find_best_matches_in_tiles, forest.min_agreement),
        "id bigint, partner bigint, agreement bigint",
    )
    best_matches = tile_matches.groupBy("id", F.expr("partner < id")).agg(
        F.max_by("partner", "agreement").alias("partner")
    )
    return best_matches.selectExpr("id", "array(partner) AS partners")


def _iter_leaves(
    members: DataFrame, signatures: DataFrame, forest: ForestConfig
) -> Iterator[DataFrame]:
    """Yield, for each tree level, the members of the leaf nodes that contain more than one group."""
    for level in range(1, forest.depth + 1):
        group_counts = members.groupBy("node", "group").count()
        node_stats = group_counts.groupBy("node").agg(
            F.expr("sum(count) AS size"),
            F.expr("max_by(group, count) AS core"),
            F.expr("sum(count) - max(count) AS outsiders"),
        )
        # Comparing replicates each member once per slice of outsiders; splitting replicates it once per branch.
        is_large = (
            f"outsiders > {forest.tile_size * forest.branches}"
            if level < forest.depth
            else "false"
        )
        node_stats, n_large = materialize_with_count(
            node_stats.where("outsiders > 0"), is_large
        )
        yield members.join(node_stats.where(f"NOT {is_large}"), "node")
        if not n_large:
            return
        large_node_members = members.join(
            node_stats.where(is_large), "node", "left_semi"
        ).join(signatures, "id")
        members = materialize(
            _expand_to_children(large_node_members, forest.branches, forest)
        )


def find_remaining_candidates(
    members: DataFrame, signatures: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Return all cross-group candidates, as ``id`` and ``partners``, for rows of ``node``, ``id`` and ``group``.

    In each leaf, the outsiders are probes and all members are targets. Both are partitioned into slices,
    and each pair of probe and target slices forms a tile, so nodes of any size are handled and none is skipped.
    """
    leaves = reduce(
        DataFrame.unionByName, _iter_leaves(members, signatures, forest)
    ).selectExpr(
        "node",
        "id",
        "group",
        "group != core AS is_outsider",
        "xxhash64(id) AS lot",
        f"ceil(outsiders / {forest.tile_size}) AS probe_slices",
        f"ceil(size / {forest.tile_size}) AS target_slices",
    )
    target_tiles_expr = """transform(sequence(0, probe_slices - 1), other ->
        struct(other AS probe_slice, pmod(lot, target_slices) AS target_slice, false AS is_probe))"""
    probe_tiles_expr = """transform(sequence(0, target_slices - 1), other ->
        struct(pmod(lot, probe_slices) AS probe_slice, other AS target_slice, true AS is_probe))"""
    tiles = (
        leaves.join(signatures, "id")
        .selectExpr(
            "*",
            f"inline(concat({target_tiles_expr}, IF(is_outsider, {probe_tiles_expr}, array())))",
        )
        .selectExpr(
            "*",
            "xxhash64(node, probe_slice, target_slice) AS tile",
            "NOT is_probe AS is_target",
        )
        .select(
            "tile",
            "id",
            "signature",
            "group",
            "is_probe",
            "is_target",
            "is_outsider",
            "probe_slice",
        )
    )
    tile_matches = _partition_by_tile(tiles).mapInArrow(
        partial(_find_all_matches_in_tiles, forest.min_agreement),
        "id bigint, probe_slice bigint, partners array<bigint>",
    )
    # Deduplicate, since most pairs are found in many trees. A list holds at most one tile of partners per leaf of its set.
    partners = F.sort_array(F.array_distinct(F.flatten(F.collect_list("partners"))))
    return (
        tile_matches.groupBy("id", "probe_slice")
        .agg(partners.alias("partners"))
        .drop("probe_slice")
    )
