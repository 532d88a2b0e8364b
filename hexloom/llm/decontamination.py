"""Detect benchmark contamination in training text using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array for each shard, and binary
searches it for the suffixes of the benchmark items. Items that share no window (n-gram) hash with the
shard cannot match and are skipped, so the cost per shard is roughly independent of the benchmark.

The benchmark is broadcast in blocks of bounded size. Each block after the first requires another
pass over the corpus, which materializes only the matches.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.functions.text import let
from hexloom.llm.batches import (
    to_list_array,
    vectorized_bisect,
    chunk_by_size,
    map_texts,
    concat_ranges,
    find_run_starts,
)
from hexloom.llm.frames import (
    with_lookup_value,
    content_hash,
    materialize,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from hexloom.llm.prefix_hashes import ExactSubstringIds, PrefixHashes
from hexloom.llm.spans import merged, total_length_sql
from hexloom.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words
from hexloom.operators.lookup import Lookup

_MATCH_FIELDS = ("start", "length", "item_id", "item_start")
_MATCH_RESULT_SCHEMA = "n_words bigint, matches array<struct<start: bigint, length: bigint, item_id: string, item_start: bigint>>"
_SHARD_BYTES = 2**21
_BLOCK_BYTES = 2**25


class Shard(NamedTuple):
    """Texts encoded as one array of word ids, with a unique sentinel after each text, plus its suffix array."""

    vocabulary: pa.Array
    symbols: np.ndarray
    bounds: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Shard":
        """Build a shard from tokenized texts."""
        sentinels = len(words.vocabulary) + np.arange(len(words.offsets) - 1)
        symbols = np.insert(words.ids.astype(np.int64), words.offsets[1:], sentinels)
        return cls(
            words.vocabulary,
            symbols,
            words.offsets + np.arange(len(words.offsets)),
            build_suffix_array(symbols),
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def in_terms_of(self, other: "Shard") -> np.ndarray:
        """Map the symbols to another shard's word ids, using -1 for sentinels and out-of-vocabulary words."""
        id_mapping = (
            pc.index_in(self.vocabulary, other.vocabulary).fill_null(-1).to_numpy()
        )
        return np.append(id_mapping, -1).take(self.symbols, mode="clip")


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int64)
    keys, depth = symbols, 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied[key_order]]
        starts = find_run_starts(keys[key_order])
        sizes = np.diff(starts, append=len(tied))
        rank[order[tied]] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        keys = rank[order[tied]] * len(symbols) + rank[order[tied] + depth]
        depth = depth * 2
    return order


def _search_suffix_array(
    train: Shard, word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array range prefixed by each span of ``word_ids``, narrowing it one word at a time."""
    low = np.zeros(len(starts), np.int64)
    high = np.full(len(starts), len(train.suffixes))
    for depth in range(lengths.max(initial=0)):
        active = np.flatnonzero((lengths > depth) & (low < high))

        def find_lower_bound(targets: np.ndarray) -> np.ndarray:
            return vectorized_bisect(
                low[active],
                high[active],
                lambda i, mid: train.symbols[train.suffixes[mid] + depth] < targets[i],
            )

        query_ids = word_ids[starts[active] + depth]
        low[active], high[active] = find_lower_bound(query_ids), find_lower_bound(
            query_ids + 1
        )
    return low, high


def _find_longest_matches(
    train: Shard, test: Shard, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the train position, best test suffix and match length for each occurrence of an item's windows."""
    probes = test.suffixes[np.argsort(test.text_at(test.suffixes), kind="stable")]
    items = test.text_at(probes)
    remaining = test.bounds[items + 1] - probes - 1
    min_lengths = np.clip(np.diff(test.bounds)[items] - 1, 1, window)
    low, high = _search_suffix_array(
        train, test.in_terms_of(train), probes, min_lengths
    )
    probes, items, remaining, low, high = (
        values[low < high] for values in (probes, items, remaining, low, high)
    )
    if not len(probes):
        return probes, probes, probes

    # An item's suffixes that start with the same window are adjacent and sorted. Comparing them all with every
    # occurrence would be quadratic, but the best match is one of the two around the occurrence's insertion point.
    group_starts = find_run_starts(items, low)
    counts = (high - low)[group_starts]
    positions = train.suffixes[concat_ranges(low[group_starts], counts)]
    starts = np.repeat(group_starts, counts)
    stops = np.repeat(np.append(group_starts[1:], len(probes)), counts)
    matched_texts = np.unique(train.text_at(positions))
    text_positions = concat_ranges(
        train.bounds[matched_texts], np.diff(train.bounds)[matched_texts]
    )
    substring_ids = ExactSubstringIds(
        np.concatenate([test.symbols, train.in_terms_of(test)[text_positions]]),
        int(remaining.max()),
    )
    offsets = len(test.symbols) + np.searchsorted(text_positions, positions)
    max_lengths = len(substring_ids.symbols) - offsets
    insertion_points = vectorized_bisect(
        starts,
        stops,
        lambda i, mid: substring_ids.in_order(
            probes[mid], remaining[mid] + 1, offsets[i], max_lengths[i]
        ),
    )
    neighbors = np.clip([insertion_points - 1, insertion_points], starts, stops - 1)
    lengths = np.array(
        [
            substring_ids.common_extension(
                probes[i], offsets, np.minimum(remaining[i], max_lengths)
            )
            for i in neighbors
        ]
    )
    return (
        positions,
        probes[np.choose(lengths.argmax(axis=0), neighbors)],
        lengths.max(axis=0),
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(texts, ASCII_NON_ALPHANUMERIC)


def _build_window_index(
    items: pa.Array, window: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each window size to its sorted window hashes and the item index of each hash."""
    parts_by_size = {}
    for chunk in chunk_by_size(items, _SHARD_BYTES):
        words = _tokenize(items[chunk])
        hashes, lengths = PrefixHashes(words.vocabulary_hashes()[words.ids]), np.diff(
            words.offsets
        )
        for size in np.unique(np.minimum(lengths[lengths > 0], window)).tolist():
            rows = np.flatnonzero(np.minimum(lengths, window) == size)
            starts = concat_ranges(words.offsets[rows], lengths[rows] - size + 1)
            item_indices = np.repeat(
                chunk.start + rows, lengths[rows] - size + 1
            ).astype(np.int32)
            parts_by_size.setdefault(size, []).append(
                (hashes.of(starts, starts + size), item_indices)
            )

    def sort_by_hash(
        hashes: np.ndarray, item_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(hashes)
        return hashes[order], item_indices[order]

    return {
        size: sort_by_hash(*map(np.concatenate, zip(*parts)))
        for size, parts in parts_by_size.items()
    }


def _find_candidate_items(
    words: Words, index: dict[int, tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the indices of the items that share a window hash with ``words``. There are no false negatives."""
    hashes = PrefixHashes(words.vocabulary_hashes()[words.ids])
    candidates = [np.empty(0, np.int32)]
    for size, (item_hashes, item_indices) in index.items():
        shard_hashes = np.sort(hashes.of(slice(-size), slice(size, None)))
        shard_hashes = shard_hashes[find_run_starts(shard_hashes)]
        common_hashes = shard_hashes[
            item_hashes.take(np.searchsorted(item_hashes, shard_hashes), mode="clip")
            == shard_hashes
        ]
        starts, stops = (
            np.searchsorted(item_hashes, common_hashes, side)
            for side in ("left", "right")
        )
        candidates.append(item_indices[concat_ranges(starts, stops - starts)])
    return np.unique(np.concatenate(candidates))


def _match_shard(block: Broadcast, window: int, texts: pa.Array) -> pa.Array:
    (all_ids, all_items, index), words = block.value, _tokenize(texts)
    candidates = _find_candidate_items(words, index)
    item_ids = all_ids.take(candidates)
    train = Shard.of(words)
    test = Shard.of(_tokenize(all_items.take(candidates)))
    positions, probes, lengths = _find_longest_matches(train, test, window)
    items = test.text_at(probes)

    # Keep only maximal matches: one that ends no later than an earlier match of the same item is contained in it.
    order = np.lexsort((positions, items))
    running_max_end = np.maximum.accumulate(
        (items * len(train.symbols) + positions + lengths)[order]
    )
    maximal_indices = order[find_run_starts(running_max_end)]
    maximal_indices = maximal_indices[
        np.argsort(positions[maximal_indices], kind="stable")
    ]
    positions, probes, lengths, items = (
        values[maximal_indices] for values in (positions, probes, lengths, items)
    )

    rows = train.text_at(positions)
    fields = [
        positions - train.bounds[rows],
        lengths,
        item_ids.take(items),
        probes - test.bounds[items],
    ]
    matches = to_list_array(
        pa.StructArray.from_arrays(fields, _MATCH_FIELDS),
        np.bincount(rows, minlength=len(texts)),
    )
    return pa.StructArray.from_arrays(
        [np.diff(train.bounds) - 1, matches], ["n_words", "matches"]
    )


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Broadcast]:
    """Index and broadcast the items in one or more blocks, each of at most ``block_bytes`` plus one item."""

    def broadcast_block(items: list) -> Broadcast:
        ids = pa.array([item_id for item_id, _ in items], pa.string())
        texts = pa.array([text for _, text in items], pa.binary())
        return benchmark.sparkSession.sparkContext.broadcast(
            (ids, texts, _build_window_index(texts, window))
        )

    block, size = [], 0
    items = benchmark.select(
        F.expr("coalesce(string(item_id), '')"), text_or_empty().cast("binary")
    )
    for item in items.toLocalIterator():
        if size >= block_bytes:
            yield broadcast_block(block)
            block, size = [], 0
        block.append(item)
        size += sum(map(len, item)) + 1
    yield broadcast_block(block)


def _with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    output_col: str,
    window: int,
    block_bytes: int,
) -> DataFrame:
    """Add the struct column ``output_col`` with each text's word count and its matches across all benchmark blocks."""
    if window < 1:
        raise ValueError("the window must have at least one word")

    def match_block(block: Broadcast) -> Column:
        return map_texts(
            partial(_match_shard, block, window),
            _MATCH_RESULT_SCHEMA,
            text_or_empty(),
            chunk_bytes=_SHARD_BYTES,
        )

    def materialize_matches(block: Broadcast) -> DataFrame:
        matches = documents.select(
            content_hash(text_or_empty()).alias("key"),
            match_block(block).alias("found"),
        )
        matches = materialize(
            matches.select("key", F.explode("found.matches").alias("match"))
        )
        block.destroy()
        return matches

    blocks = _broadcast_benchmark_blocks(benchmark, window, block_bytes)
    first_pass = documents.withColumn(output_col, match_block(next(blocks)))
    if not (extra_matches := list(map(materialize_matches, blocks))):
        return first_pass
    matches_by_hash = (
        reduce(DataFrame.union, extra_matches)
        .groupBy("key")
        .agg(F.collect_set("match").alias("value"))
    )
    extra_col = temp_column_name()
    combined = F.col(output_col).withField(
        "matches", F.concat(F.col(output_col).matches, F.coalesce(extra_col, F.array()))
    )
    return (
        with_lookup_value(
            first_pass,
            content_hash(text_or_empty()),
            Lookup.of(matches_by_hash),
            extra_col,
        )
        .withColumn(output_col, combined)
        .drop(extra_col)
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Add each text's verbatim ``matches`` against a benchmark with columns ``item_id`` and ``text``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A match spans
    at least ``window`` words, or an entire item if the item is shorter. Each match has a ``start`` and
    ``length`` in words, an ``item_id`` cast to string and an ``item_start``, and is not contained in another
    match of that item. If the passage occurs more than once in the item, only one position is reported.
    Also adds ``n_words``, ``n_hit`` (the number of words covered by a match) and ``contaminated``.

    Null or empty texts and items have no words and match nothing; long ones are not truncated.
    A null item id is treated as an empty string, and duplicate items match once. Documents are checked
    independently, so duplicate rows are preserved. Either table may be empty. Input columns with the
    same names as the output columns are overwritten.
    """
    temp_col = temp_column_name()
    hit_spans = merged(
        f"{temp_col}.matches.start",
        f"transform({temp_col}.matches, match -> match.start + match.length)",
    )
    distinct_matches = let(
        "sorted",
        f"sort_array({temp_col}.matches)",
        "filter(sorted, (one, i) -> i = 0 OR one != sorted[i - 1])",
    )
    results = F.struct(
        F.col(temp_col).n_words.alias("n_words"),
        F.expr(total_length_sql(hit_spans)).alias("n_hit"),
        F.expr(f"size({temp_col}.matches) > 0").alias("contaminated"),
        F.expr(distinct_matches).alias("matches"),
    )
    return with_struct_fields(
        _with_benchmark_matches(documents, benchmark, temp_col, window, block_bytes),
        results,
    ).drop(temp_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, leaving the rest unchanged."""
    temp_col = temp_column_name()
    return (
        _with_benchmark_matches(documents, benchmark, temp_col, window, block_bytes)
        .where(f"size({temp_col}.matches) = 0")
        .drop(temp_col)
    )
