"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Exact duplicates are merged first. Chosen-path trees generate candidate pairs from the MinHash signatures
of the distinct texts, and every match is verified against the full shingle sets. This runs in two passes:
first on each text's nearest neighbours, which merges large duplicate clusters with few comparisons,
and then on all candidate pairs that are still in different groups.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.llm.batches import (
    to_list_array,
    chunk_by_size,
    map_texts,
    find_run_starts,
    splitmix64,
    rebatch_by_key,
)
from hexloom.llm.chosen_path import (
    ForestConfig,
    find_nearest_candidates,
    assign_initial_nodes,
    find_remaining_candidates,
)
from hexloom.llm.frames import (
    with_lookup_value,
    content_hash,
    materialize,
    materialize_with_count,
    temp_column_name,
    text_or_empty,
)
from hexloom.llm.words import split_words
from hexloom.operators.components import find_connected_components
from hexloom.operators.lookup import Lookup
from hexloom.sources.workspace import observe

_SHINGLES_PER_BATCH = 1024

# Maximum number of candidate lists per verification block, and of partners per list.
_BLOCK_SIDE = 48


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes. A text shorter than ``width`` words is one shingle."""
    for chunk in chunk_by_size(texts, 2**20):
        words = split_words(texts[chunk])
        ngrams = [words.vocabulary_hashes()[words.ids]]
        for length in range(1, width):
            ngrams.append(splitmix64(ngrams[-1][:-1]) + ngrams[0][length:])
        for start, stop in pairwise(words.offsets.tolist()):
            extra_words = max(min(stop - start, width) - 1, 0)
            shingles = np.sort(ngrams[extra_words][start : stop - extra_words])
            yield shingles[find_run_starts(shingles)]


def _compute_minhash(width: int, tokens: int, texts: pa.Array) -> pa.Array:
    """Return each text's shingle count and MinHash signature: the low 16 bits of the minimum under each of ``tokens`` permutations."""
    multipliers = (
        splitmix64(np.arange(1, tokens + 1, dtype=np.uint64)).astype(np.uint32)[:, None]
        | 1
    )
    shingle_counts = np.zeros(len(texts), np.int64)
    min_hashes = np.full((len(texts), tokens), 2**32 - 1, np.uint32)
    for row, shingles in enumerate(iter_shingle_sets(texts, width)):
        shingle_counts[row] = len(shingles)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = multipliers * shingles[
                start : start + _SHINGLES_PER_BATCH
            ].astype(np.uint32)
            np.minimum(min_hashes[row], permuted.min(axis=1), out=min_hashes[row])
    signatures = to_list_array(
        min_hashes.astype(np.int16).ravel(), np.full(len(texts), tokens)
    )
    return pa.StructArray.from_arrays(
        [shingle_counts, signatures], ["n_shingles", "signature"]
    )


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> bool:
    n_common = int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )
    return (
        n_common * threshold.denominator
        >= (len(left) + len(right) - n_common) * threshold.numerator
    )


def _verify_candidate_blocks(
    width: int, threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs and yield edges between groups. A pair is skipped only if its groups are already connected."""
    for block in rebatch_by_key(batches, "block", 256):
        ids, parents = block["id"].to_pylist(), {}
        shingle_sets, groups = dict(
            zip(ids, iter_shingle_sets(block["text"], width))
        ), dict(zip(ids, block["group"].to_pylist()))

        def find_root(member_id: int) -> int:
            while groups[member_id] in parents:
                groups[member_id] = parents[groups[member_id]]
            return groups[member_id]

        for source_id, partner_ids in zip(ids, block["partners"].to_pylist()):
            for partner_id in partner_ids:
                if find_root(source_id) != find_root(
                    partner_id
                ) and _meets_jaccard_threshold(
                    shingle_sets[source_id], shingle_sets[partner_id], threshold
                ):
                    parents[find_root(source_id)] = find_root(partner_id)
        edges = [
            pa.array(endpoints, pa.int64())
            for endpoints in (parents.keys(), parents.values())
        ]
        yield pa.record_batch(edges, names=["source", "target"])


def _compute_group_merges(
    candidates: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Verify candidate rows of ``id`` and ``partners``, and map each connected ``group`` to its new ``leader``.

    Candidate lists with the same minimum id tend to overlap, so they are co-located in one block, which
    receives each text only once.
    """
    chunks_expr = f"transform(sequence(1, size(partners), {_BLOCK_SIDE}), start -> slice(partners, start, {_BLOCK_SIDE}))"
    candidate_lists = candidates.selectExpr("id", f"explode({chunks_expr}) AS partners")
    blocks = (
        materialize(candidate_lists.selectExpr("*", "least(id, partners[0]) AS lowest"))
        .repartitionByRange("lowest", "id")
        .sortWithinPartitions("lowest", "id")
        .selectExpr(
            "id",
            "partners",
            f"monotonically_increasing_id() DIV {_BLOCK_SIDE} AS block",
        )
    )
    partner_only_expr = "transform(array_except(flatten(lists.partners), lists.id), id -> struct(id, array() AS partners))"
    members = (
        materialize(blocks)
        .groupBy("block")
        .agg(F.collect_list(F.struct("id", "partners")).alias("lists"))
    )
    members_with_text = members.selectExpr(
        "block", f"inline(concat(lists, {partner_only_expr}))"
    ).join(texts, "id")
    edges = (
        members_with_text.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(
            partial(_verify_candidate_blocks, width, Fraction(str(threshold))),
            "source bigint, target bigint",
        )
    )
    edges, n_edges = materialize_with_count(edges)
    return (
        find_connected_components(edges).select("node", "leader") if n_edges else edges
    ).toDF("group", "leader")


def _apply_group_merges(df: DataFrame, *merges: DataFrame) -> DataFrame:
    """Add the ``group`` of each ``id`` after applying ``merges`` in order."""
    df = df.withColumn("group", F.col("id"))
    for leaders in merges:
        df = (
            df.join(leaders, "group", "left")
            .withColumn("group", F.coalesce("leader", "group"))
            .drop("leader")
        )
    return df


def _assign_duplicate_groups(
    documents: DataFrame, width: int, forest: ForestConfig
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_id``, ``n_shingles`` and ``group``, which is null for a text without words."""
    if width < 1:
        raise ValueError("a shingle must have at least one word")
    hashed_docs = documents.select(
        "doc_id",
        text_or_empty().alias("text"),
        content_hash(text_or_empty()).alias("text_id"),
    )
    sketch = map_texts(
        partial(_compute_minhash, width, forest.tokens),
        "n_shingles bigint, signature array<smallint>",
        "text",
    )
    sketches = materialize(
        hashed_docs.select("doc_id", "text_id", sketch.alias("sketch")).select(
            "doc_id", "text_id", "sketch.*"
        )
    )
    distinct_texts = (
        sketches.where("n_shingles > 0").select("text_id", "signature").distinct()
    )
    distinct_texts = materialize(
        distinct_texts.withColumn("id", F.monotonically_increasing_id())
    )
    signatures = distinct_texts.select("id", "signature")
    id_mapping = distinct_texts.select("id", "text_id")

    nodes = assign_initial_nodes(signatures, forest)
    candidate_ids = Lookup.of(id_mapping.join(nodes.select("id").distinct(), "id"))
    texts = materialize(
        candidate_ids.join(hashed_docs, ["text_id"]).select("id", "text").distinct()
    )
    first_merges = _compute_group_merges(
        find_nearest_candidates(nodes, signatures, forest),
        _apply_group_merges(texts),
        width,
        forest.threshold,
    )
    remaining_candidates = find_remaining_candidates(
        materialize(_apply_group_merges(nodes.drop("size"), first_merges)),
        signatures,
        forest,
    )
    second_merges = _compute_group_merges(
        remaining_candidates,
        _apply_group_merges(texts, first_merges),
        width,
        forest.threshold,
    )
    groups = _apply_group_merges(id_mapping, first_merges, second_merges)
    return materialize(
        sketches.join(groups, "text_id", "left").select(
            "doc_id", "text_id", "n_shingles", "group"
        )
    )


def find_near_duplicates(
    documents: DataFrame, width: int = 5, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its group) and ``kept`` flag.

    Shingles are ``width`` consecutive words, split on ASCII whitespace with A to Z lower-cased; a shorter
    text is one shingle. Groups are the connected components of pairs whose Jaccard similarity is at
    least ``forest.threshold``. There are no false positives, and a true pair is missed with probability
    at most ``1 - forest.recall``, which falls quickly as the similarity rises.

    A null or empty text has no shingles and forms its own group; long texts are not truncated. Rows
    sharing an id are separate documents, and duplicate rows get the same result. A row with a null
    id is kept only if every id in its group is null. Other columns are ignored, and empty input
    returns no rows.
    """
    assignments = _assign_duplicate_groups(documents, width, forest)
    min_ids = materialize(
        assignments.where("group IS NOT NULL")
        .groupBy("group")
        .agg(F.min("doc_id").alias("lowest"))
    )
    labelled = assignments.join(min_ids, "group", "left").withColumn(
        "component_id", F.coalesce("lowest", "doc_id")
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Deduplicate documents, keeping exactly one unmodified row per ``find_near_duplicates`` group.

    The row with the lowest id is kept, nulls last. Ties are broken by text hash, then arbitrarily.
    """
    assignments = _assign_duplicate_groups(documents, width, forest).where(
        "group IS NOT NULL"
    )
    assignments = assignments.selectExpr(
        "group", "struct(doc_id IS NULL AS lacks_id, doc_id, text_id) AS key"
    )
    canonical_keys = (
        assignments.groupBy("group")
        .agg(F.min("key").alias("winner"), F.count("*").alias("size"))
        .where("size > 1")
    )
    key_counts = (
        assignments.join(materialize(canonical_keys), "group")
        .groupBy("key", F.expr("key = winner AS value"))
        .count()
    )
    duplicate_keys, tie_metrics = observe(
        key_counts.where("NOT value OR count > 1").drop("count"),
        winners="count_if(value)",
    )

    key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        content_hash(text_or_empty()).alias("text_id"),
    )
    is_canonical_col = temp_column_name()
    flagged = with_lookup_value(
        documents, key, Lookup.of(duplicate_keys), is_canonical_col
    )
    deduplicated = flagged.where(F.col(is_canonical_col).isNull())
    if tie_metrics.get["winners"]:
        resolved_ties = (
            flagged.where(is_canonical_col)
            .groupBy(key)
            .agg(F.any_value(F.struct("*")).alias("row"))
        )
        deduplicated = deduplicated.union(resolved_ties.select("row.*"))
    return deduplicated.drop(is_canonical_col)
