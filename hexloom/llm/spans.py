"""Utilities for text spans with an inclusive ``start`` and an exclusive ``end``."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hexloom.functions.text import let
from hexloom.llm.batches import map_texts


def _redact(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [
                text[cursor : span["start"]],
                f"[REDACTED {span['kind'].upper()}]",
            ]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [
            _redact(text, text_spans or [])
            for text, text_spans in zip(texts.to_pylist(), spans.to_pylist())
        ]
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span, given in code points, with ``[REDACTED <KIND>]``. Overlapping spans are merged.

    Texts without spans, including nulls, are returned unchanged and never leave the JVM.
    """
    has_spans = F.size(spans) > 0
    redacted = map_texts(
        _redact_batch,
        "string",
        F.when(has_spans, F.make_valid_utf8(text)).otherwise(""),
        spans,
    )
    return F.when(has_spans, redacted).otherwise(text)


def merged(starts: str, ends: str) -> str:
    """Build SQL that merges overlapping or adjacent intervals, given as two arrays, into sorted spans."""
    merged_starts = "filter(starts, (start, i) -> i = 0 OR start > ends[i - 1])"
    merged_ends = (
        "filter(ends, (stop, i) -> i = size(ends) - 1 OR stop < starts[i + 1])"
    )
    intervals = f"zip_with({merged_starts}, {merged_ends}, (start, stop) -> named_struct('start', start, 'end', stop))"
    return let(
        "starts", f"sort_array({starts})", let("ends", f"sort_array({ends})", intervals)
    )


def total_length_sql(spans: str) -> str:
    """Build SQL that sums the lengths of the spans."""
    return f"aggregate({spans}, 0L, (total, span) -> total + span.end - span.start)"
