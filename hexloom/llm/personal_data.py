"""Detect PII with regex patterns, plus a trained tagger for the formats that the patterns miss.

Both run over each full text in a single pass. The tagger has a few thousand weights, which are
serialized with the tasks, and no shuffle is needed.
"""

import ipaddress
from bisect import bisect_left
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.llm.batches import map_texts
from hexloom.llm.frames import temp_column_name, text_or_empty
from hexloom.llm.span_tagger import Span, SpanTagger
from hexloom.llm.spans import redact_spans

# A match can only start mid-run where the previous match ended. Asserting this keeps the search linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]++)++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Cheap prefilters: every match of a full pattern also contains a match of its prefilter.
_PREFILTER_PATTERNS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]",
    "card": "[0-9]",
    "phone": r"\+[0-9]",
}

_SPANS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, kind: string, by_pattern: boolean>>"
)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip_address(value: str) -> bool:
    if ":" in value:
        try:
            return bool(ipaddress.IPv6Address(value))
        except ValueError:
            return False
    octets = [octet.lstrip("0") for octet in regex.findall("[0-9]+", value)]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_valid(kind: str, value: str) -> bool:
    """Apply the validation that a regex or small model cannot do. Kinds without a check always pass."""
    digits = regex.sub("[^0-9]+", "", value)
    match kind:
        case "email":
            return bool(
                regex.search(r"(?i).(@|\Wat\W).", value)
                and regex.search(r"(?i)\.[\w-]|\Wdot\W", value)
            )
        case "ip":
            return _is_ip_address(value)
        case "card":
            return 12 <= len(digits) <= 19 and _passes_luhn(digits)
        case "phone":
            return 9 <= len(digits) <= 15
    return True


def _filter_tagged_spans(
    text: str, tagged_spans: list[Span], pattern_spans: list[Span]
) -> list[Span]:
    """Return valid tagged spans that neither split a word or number nor overlap the sorted ``pattern_spans``."""
    prefix_max_end = [0, *accumulate((span.end for span in pattern_spans), max)]

    def is_word_boundary(offset: int) -> bool:
        return (
            offset in (0, len(text))
            or not text[offset - 1 : offset + 1].encode().isalnum()
        )

    return [
        span
        for span in tagged_spans
        if prefix_max_end[bisect_left(pattern_spans, (span.end,))] <= span.start
        and is_word_boundary(span.start)
        and is_word_boundary(span.end)
        and _is_valid(span.kind, text[span.start : span.end])
    ]


def _detect_spans(tagger: SpanTagger, chunk: pa.Array) -> pa.Array:
    texts = chunk.to_pylist()
    pattern_spans = [[] for _ in texts]
    for kind, pattern in PATTERNS.items():
        for row in np.flatnonzero(
            pc.match_substring_regex(chunk, _PREFILTER_PATTERNS[kind])
        ):
            matches = regex.finditer(pattern, texts[row])
            pattern_spans[row] += (
                Span(*match.span(), kind)
                for match in matches
                if _is_valid(kind, match[0])
            )
    spans_per_text = [
        sorted(
            [(*span, True) for span in matched]
            + [(*span, False) for span in _filter_tagged_spans(text, tagged, matched)]
        )
        for text, tagged, matched in zip(
            texts, tagger.tag(texts), map(sorted, pattern_spans)
        )
    ]
    fields = {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "by_pattern": pa.bool_(),
    }
    return pa.array(spans_per_text, pa.list_(pa.struct(fields)))


def _spans_column(tagger: SpanTagger) -> Column:
    return map_texts(
        partial(_detect_spans, tagger),
        _SPANS_SCHEMA,
        F.make_valid_utf8(text_or_empty()),
    )


def find_personal_data(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add ``personal_data``: PII spans sorted by ``start``, ``end`` and ``kind``, with offsets in code points.

    Valid matches of ``PATTERNS`` are always included, even where two kinds overlap, and are marked
    ``by_pattern``. Tagger spans are added only if they overlap none of those matches.

    A null or empty text has no spans. Long texts are scanned in full, in linear time and with about 40
    bytes of memory per character. Rows are processed independently, so null ids and duplicate rows are
    preserved and empty input gives empty output. An existing ``personal_data`` column is overwritten.
    """
    return documents.withColumn("personal_data", _spans_column(tagger))


def redact_personal_data(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Redact every span detected by ``find_personal_data`` from ``text``, preserving all rows and columns."""
    spans_col = temp_column_name()
    with_spans = documents.withColumn(spans_col, _spans_column(tagger))
    return with_spans.withColumn(
        "text", redact_spans(F.col("text"), F.col(spans_col))
    ).drop(spans_col)
