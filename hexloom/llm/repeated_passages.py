"""Exact substring deduplication: remove every long byte string that repeats in a corpus (Lee et al., 2022).

A full suffix array would be eight times the size of the corpus, so a sparse one is built. A
*window* is a substring of the target length, and its *anchor* is its minimizer, the substring with
the lowest hash. Equal windows have equal anchors at equal offsets, so only the suffixes that start
at anchors need sorting, and only against those with the same anchor.

Identical texts are deduplicated by content hash, so only one copy is searched:

1. Consecutive windows with the same anchor form a *segment*. Segments whose anchor is unique in the
   corpus are pruned by counting hashes, before any text is shuffled.
2. Segments are deduplicated and partitioned by anchor. Segments with a skewed anchor
   are first split into shorter segments with longer anchors, at most twice.
3. Each task merge-sorts the right and left contexts of its anchors using hash comparisons. Two
   windows are equal if their common extensions to the right and to the left together cover them.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.llm.batches import (
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    splitmix64,
    rebatch_by_key,
)
from hexloom.llm.frames import (
    with_lookup_value,
    content_hash,
    salted_join,
    materialize,
    materialize_lookup,
    temp_column_name,
    text_or_empty,
)
from hexloom.llm.prefix_hashes import PrefixHashes, sort_suffixes
from hexloom.llm.spans import merged
from hexloom.operators.lookup import Lookup

_PIECE_BYTES = 2**16
_SEGMENTS_PER_SORT_BATCH = 2048
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)

# A site locates a segment of ``windows`` windows at byte offset ``first``, occurring ``repeats`` times in a row.
# ``lead`` is the anchor's offset within the segment, and ``copies`` is ``repeats`` times the text's copy count.
_SITE_SCHEMA = "id binary, anchor bigint, first int, windows int, lead int, repeats int, copies bigint"
_SEGMENT_SCHEMA = "id binary, anchor bigint, first int, later_windows int, lead int, copies bigint, content binary"


def _pieces(contents: pa.Array, window: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Yield small batches of overlapping ``(row, offset, bytes)`` chunks, with each window in exactly one chunk."""
    chunks, batch_bytes = [], 0
    for row, value in enumerate(contents):
        content = value.as_py()
        for offset in range(0, len(content) - window + 1, _PIECE_BYTES):
            chunks.append(
                (row, offset, content[offset : offset + _PIECE_BYTES + window - 1])
            )
            batch_bytes += len(chunks[-1][-1])
            if batch_bytes >= _PIECE_BYTES:
                yield chunks
                chunks, batch_bytes = [], 0
    if chunks:
        yield chunks


def _find_minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    minima = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _LOW_32_BITS_MASK).view(np.int64)


def _find_non_repeating_segments(
    hashes: PrefixHashes,
    chunk_ids: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return the indices of segments that do not repeat their predecessor. Periodic text has one segment per period."""
    stops = starts + window_counts + window - 1
    run_starts = find_run_starts(chunk_ids, window_counts, hashes.of(starts, stops))
    run_ends = np.append(run_starts[1:], len(starts)) - 1
    for first, last in zip(
        run_starts[run_ends > run_starts], run_ends[run_ends > run_starts]
    ):
        run = hashes.symbols[starts[first] : stops[last]]
        if not np.array_equal(
            run[window_counts[first] :], run[: -window_counts[first]]
        ):
            run_starts = np.union1d(run_starts, np.arange(first, last + 1))
    return run_starts


def _find_anchor_sites(
    window: int, anchor_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def find_sites(
        batch: pa.RecordBatch, chunks: list[tuple[int, int, bytes]]
    ) -> pa.RecordBatch:
        rows, offsets, contents = zip(*chunks)
        hashes = PrefixHashes(np.frombuffer(b"".join(contents), np.uint8))
        bounds = lengths_to_offsets([len(content) for content in contents])
        ngram_hashes = splitmix64(
            hashes.of(slice(-anchor_bytes), slice(anchor_bytes, None))
        )
        starts = concat_ranges(bounds[:-1], np.diff(bounds) - window + 1)
        anchors = _find_minimizer_positions(ngram_hashes, window - anchor_bytes + 1)[
            starts
        ]

        segments = find_run_starts(anchors)
        window_counts = np.diff(segments, append=len(starts))
        chunk_ids = np.searchsorted(bounds, starts[segments], "right") - 1
        run_starts = _find_non_repeating_segments(
            hashes, chunk_ids, starts[segments], window_counts, window
        )
        repeats = np.diff(run_starts, append=len(segments))
        chunk_id = chunk_ids[run_starts]
        first = starts[segments[run_starts]]
        anchor = anchors[segments[run_starts]]
        row = np.take(rows, chunk_id)
        site_fields = np.array(
            [
                first - bounds[chunk_id] + np.take(offsets, chunk_id),
                window_counts[run_starts],
                anchor - first,
                repeats,
            ]
        )
        copies = batch["copies"].to_numpy()[row] * repeats
        columns = [
            batch["id"].take(row),
            ngram_hashes[anchor].view(np.int64),
            *site_fields.astype(np.int32),
            copies,
        ]
        return pa.record_batch(
            columns,
            names=["id", "anchor", "first", "windows", "lead", "repeats", "copies"],
        )

    for batch in batches:
        if site_batches := [
            find_sites(batch, chunks) for chunks in _pieces(batch["content"], window)
        ]:
            yield pa.concat_batches(site_batches)


def _extract_segments(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents = batch["content"].to_pylist()
        all_rows = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["sites"])
        )
        all_sites = pa.RecordBatch.from_struct_array(batch["sites"].flatten())
        for offset in range(0, len(all_rows), _SEGMENTS_PER_SORT_BATCH):
            rows, sites = (
                all_rows[offset : offset + _SEGMENTS_PER_SORT_BATCH],
                all_sites[offset : offset + _SEGMENTS_PER_SORT_BATCH],
            )
            starts, window_counts, repeats = (
                sites[name].to_numpy() for name in ("first", "windows", "repeats")
            )
            stops = starts + window_counts + window - 1
            yield pa.record_batch(
                {
                    "id": batch["id"].take(rows),
                    "anchor": sites["anchor"],
                    "first": starts,
                    "later_windows": (repeats - 1) * window_counts,
                    "lead": sites["lead"],
                    "copies": batch["copies"].to_numpy()[rows] * repeats,
                    "content": [
                        contents[row][start:stop]
                        for row, start, stop in zip(rows, starts, stops)
                    ],
                }
            )


def _find_shared_window_runs(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the window runs, ``first`` to ``last``, that each segment shares with another or with a copy of itself."""
    for batch in rebatch_by_key(batches, "anchor", _SEGMENTS_PER_SORT_BATCH):
        symbols = np.frombuffer(b"".join(batch["content"].to_pylist()), np.uint8)
        bounds = lengths_to_offsets(pc.binary_length(batch["content"]).to_numpy())
        left_sizes = batch["lead"].to_numpy()
        copies = batch["copies"].to_numpy()
        anchors = bounds[:-1] + left_sizes
        right_sizes = bounds[1:] - anchors
        right_order, right_lcp = sort_suffixes(symbols, anchors, right_sizes)
        left_order, left_lcp = sort_suffixes(
            symbols[::-1].copy(), len(symbols) - anchors, left_sizes
        )
        right_rank = np.argsort(right_order)
        left_rank = np.argsort(left_order)

        # One column per window of a segment, plus a padding column on each side.
        is_repeated = np.zeros((len(batch), left_sizes.max() + 3), bool)
        for anchor_offset in range(left_sizes.max() + 1):
            rows = np.flatnonzero(
                (left_sizes >= anchor_offset) & (right_sizes >= window - anchor_offset)
            )
            right_class = np.cumsum(right_lcp < window - anchor_offset)[
                right_rank[rows]
            ]
            left_class = np.cumsum(left_lcp < anchor_offset)[left_rank[rows]]
            _, window_class = np.unique(
                right_class * (len(batch) + 1) + left_class, return_inverse=True
            )
            is_repeated[rows, left_sizes[rows] - anchor_offset + 1] = (
                np.bincount(window_class, copies[rows])[window_class] > 1
            )
        rows, edges = np.nonzero(is_repeated[:, 1:] != is_repeated[:, :-1])
        yield pa.record_batch(
            {
                "id": batch["id"].take(rows[::2]),
                "first": edges[::2],
                "last": edges[1::2] - 1,
            }
        )


def _find_shared_segments(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the segments whose anchor repeats. ``texts`` needs a unique ``id``, plus ``content`` and ``copies``."""
    sites = materialize(
        texts.mapInArrow(
            partial(_find_anchor_sites, window, anchor_bytes), _SITE_SCHEMA
        )
    )
    shared_anchors = materialize(
        sites.groupBy("anchor")
        .agg(F.sum("copies").alias("total"))
        .where("total > 1")
        .drop("total")
    )
    site = F.struct("anchor", "first", "windows", "lead", "repeats")
    candidate_sites = (
        salted_join(sites, shared_anchors, "anchor", "left_semi")
        .groupBy("id")
        .agg(F.collect_set(site).alias("sites"))
    )
    return texts.join(materialize(candidate_sites), "id").mapInArrow(
        partial(_extract_segments, window), _SEGMENT_SCHEMA
    )


def _split_into_bands(segments: DataFrame, window: int, width: int) -> DataFrame:
    """Split segments into bands of up to ``width`` windows, each anchored on all the bytes that its windows share.

    Bands are numbered backwards from the old anchor, so equal windows still have equal anchors at equal offsets.
    """
    min_anchor_offset = f"lead - (length(content) - {window})"
    return (
        segments.selectExpr(
            "*",
            f"explode(sequence(({min_anchor_offset}) DIV {width}, lead DIV {width})) AS band",
        )
        .selectExpr("*", f"int(lead - band * {width}) AS core")
        .selectExpr("*", f"greatest(core - {width - 1}, 0) AS first")
        .selectExpr(
            "id",
            f"xxhash64(anchor, band, substr(content, core + 1, {window - width + 1})) AS anchor",
            "first",
            "0 AS later_windows",
            "core - first AS lead",
            "copies",
            f"substr(content, first + 1, core - first + {window}) AS content",
        )
    )


def _find_repeated_windows(
    occurrences: DataFrame, window: int, band_widths: Sequence[int], group_size: int
) -> DataFrame:
    """Return the runs of repeated windows, ``first`` to ``last``, keyed by the ``id`` of the parent text or segment.

    Segments with a skewed anchor are split recursively, using the next of ``band_widths`` at each level.
    """
    occurrences = materialize(
        occurrences.withColumn("segment", content_hash(F.col("content")))
    )
    segments = occurrences.groupBy(
        F.col("segment").alias("id"), "anchor", "lead", "content"
    )
    segments = segments.agg(F.sum("copies").alias("copies"))
    # After the last split only the sort reads the segments, so there is no need to materialize them.
    segments = materialize(segments) if band_widths else segments

    def find_runs(df: DataFrame) -> DataFrame:
        by_anchor = df.repartition("anchor").sortWithinPartitions("anchor")
        return by_anchor.mapInArrow(
            partial(_find_shared_window_runs, window),
            "id binary, first bigint, last bigint",
        )

    skewed_anchors = (
        segments.groupBy("anchor").count().where(f"count > {group_size}").drop("count")
    )
    if band_widths and (skew_lookup := materialize_lookup(skewed_anchors)).size:
        # Skew comes from a common passage in many contexts. Longer anchors include that context, up to a whole window.
        bands = _split_into_bands(
            skew_lookup.join(segments, ["anchor"], "left_semi"), window, band_widths[0]
        )
        skewed_runs = _find_repeated_windows(bands, window, band_widths[1:], group_size)
        segment_runs = find_runs(
            skew_lookup.join(segments, ["anchor"], "left_anti")
        ).unionByName(skewed_runs)
    else:
        segment_runs = find_runs(segments)
    runs = materialize_lookup(
        segment_runs.selectExpr(
            "id AS segment", "first AS run_first", "last AS run_last"
        )
    )
    return runs.join(occurrences.drop("content"), ["segment"]).selectExpr(
        "id", "first + run_first AS first", "first + run_last + later_windows AS last"
    )


def _remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(content: bytes, removed: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in removed)]
        stops = [*(span["start"] for span in removed), len(content)]
        return b"".join(content[start:stop] for start, stop in zip(starts, stops))

    return pa.array(
        map(remove_from_text, contents.to_pylist(), spans.to_pylist()), pa.binary()
    )


def _deduplicate_texts(
    documents: DataFrame, content: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts, and the ``id`` and ``size`` of duplicated ones. Only duplicated texts are shuffled."""
    texts = documents.select(
        content_hash(content).alias("id"),
        content.alias("content"),
        F.expr("1L AS copies"),
    )
    duplicate_lookup = Lookup.of(
        texts.groupBy("id", F.length("content").alias("size"))
        .count()
        .where("count > 1")
        .drop("count")
    )
    unique_texts, duplicate_texts = (
        duplicate_lookup.join(texts, ["id"], how) for how in ("left_anti", "left_semi")
    )
    return (
        materialize(unique_texts.union(duplicate_texts.distinct())),
        duplicate_lookup.rows,
    )


def _find_repeated_spans(
    texts: DataFrame, duplicates: DataFrame, window: int, group_size: int
) -> DataFrame:
    """Return the ``id`` of each text with repeated windows, and the ``spans`` that those windows cover."""
    full_text_runs = duplicates.where(f"size >= {window}").selectExpr(
        "id", "0", f"size - {window}"
    )
    anchor_bytes = max(window // 3, 1)
    # Each split costs several shuffles, so go from the longest segment to single windows in two of similar fan-out.
    band_widths = sorted({isqrt(window - anchor_bytes + 1), 1}, reverse=True)
    runs = _find_repeated_windows(
        _find_shared_segments(texts, window, anchor_bytes),
        window,
        band_widths,
        group_size,
    ).union(full_text_runs)
    runs_by_text = runs.groupBy("id").agg(
        F.collect_set(F.struct("first", "last")).alias("runs")
    )
    spans_sql = merged("runs.first", f"transform(runs, run -> run.last + {window})")
    return materialize(runs_by_text.selectExpr("id", f"{spans_sql} AS spans"))


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 400,
    group_size: int = 1024,
    flag_window: int | None = None,
) -> DataFrame:
    """Add each text's ``removed`` spans, as UTF-8 byte offsets, and the remaining ``kept_bytes``.

    A byte is removed if it lies in a substring of ``window`` bytes that also occurs elsewhere, in the
    same text or another. All occurrences are removed, so no tie-breaking is needed: duplicate rows lose
    all their text. Matches never cross texts, and a span may end inside a character. The result is exact.
    With a shorter ``flag_window``, the spans that would be removed at that length are added as ``flagged``.

    A null text is treated as empty, and a text shorter than the window is unchanged. Long texts are
    searched in overlapping chunks. Only ``text`` is read, existing columns with the same names as the
    outputs are overwritten, and empty input gives empty output. An anchor with more than ``group_size``
    distinct segments is split across tasks to limit skew, which does not affect the result.
    """
    if not 1 <= (flag_window or window) <= window:
        raise ValueError(
            "a window must have at least one byte, and that for flagging must not be the longer one"
        )
    content = text_or_empty().cast("binary")
    texts, duplicates = _deduplicate_texts(documents, content)
    spans = flagged = _find_repeated_spans(
        texts, duplicates, flag_window or window, group_size
    )
    if flag_window:
        # Both occurrences of a long repeat lie inside flagged spans, so other texts can be skipped.
        candidates = texts.join(
            flagged.where(f"exists(spans, span -> span.end - span.start >= {window})"),
            "id",
            "semi",
        )
        spans = _find_repeated_spans(
            materialize(candidates), duplicates, window, group_size
        )
    joined_spans = flagged.toDF("key", "flagged").join(
        spans.toDF("key", "removed"), "key", "left"
    )

    spans_col = temp_column_name()
    has_removals = F.col(spans_col).removed.isNotNull()
    removed = F.coalesce(F.col(spans_col).removed, F.array())
    kept_bytes = map_texts(
        _remove_spans,
        "binary",
        F.when(has_removals, content).otherwise(F.lit(b"")),
        removed,
    )
    output_columns = {
        "removed": removed,
        "kept_bytes": F.when(has_removals, kept_bytes).otherwise(content),
    }
    if flag_window:
        output_columns["flagged"] = F.coalesce(F.col(spans_col).flagged, F.array())
    spans_lookup = Lookup.of(
        joined_spans.selectExpr("key", "struct(flagged, removed) AS value")
    )
    return (
        with_lookup_value(documents, content_hash(content), spans_lookup, spans_col)
        .withColumns(output_columns)
        .drop(spans_col)
    )
