"""Count the links between two vocabularies over a corpus with an external sort, and compute per-row statistics.

1. A *record* stores how often a pair of ids occurs in a row. The records of each block of rows are
   radix-partitioned by B id, sorted, and spilled to shared storage as zstd *runs*. A run stores each pair
   once with its subtotal, separately from the records, so frequent pairs do not skew the merge.
2. The runs of each partition go through k-way heap merges with bounded fan-in until one remains.
   Runs are sorted by B id, so each id's maximum count is known as soon as its pairs have been read.
3. The spilled records are read again, looked up in the merged runs, and aggregated by row.
"""

import heapq
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from hexloom.llm.batches import to_list_array, chunk_by_size
from hexloom.llm.frames import materialize, materialize_with_count

# A link is packed into one integer: the B id in the high bits and the A id in the low ID_BITS bits.
ID_BITS = 32

_RADIX = 16
_RUNS_SCHEMA = "array<struct<radix: int, pairs: binary, records: binary>>"
_RUN_FIELDS = {"radix": pa.int32(), "pairs": pa.binary(), "records": pa.binary()}

# Run entry layout: the pair, its count, and the maximum count for its B id (populated by the merge).
_ENTRY_FORMAT = "<3q"

# Takes valid, non-null texts and returns result columns and a list of links for each text.
Linker = Callable[[pa.Array], tuple[pa.RecordBatch, pa.Array]]


def _compress_array(values: np.ndarray, dtype: str) -> bytes:
    return zstandard.compress(values.astype(dtype).tobytes(), 1)


def _decompress_array(data: bytes, dtype: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype)


def _read_entry_columns(run: bytes) -> np.ndarray:
    return _decompress_array(run, "<i8").reshape(-1, 3).T


def _iter_entries(run: bytes) -> Iterator[tuple[int, int, int]]:
    with zstandard.ZstdDecompressor().stream_reader(run) as reader:
        while chunk := reader.read(1024 * struct.calcsize(_ENTRY_FORMAT)):
            yield from struct.iter_unpack(_ENTRY_FORMAT, chunk)


def _build_runs(links: pa.Array) -> Iterator[dict]:
    """Yield one block's sorted runs. Record positions (``pair_index * n_rows + row_index``) are delta-encoded."""
    encoded = links.flatten().dictionary_encode()
    n_rows = len(links)
    pairs = encoded.dictionary.to_numpy()
    radix = (pairs >> ID_BITS) % _RADIX
    sort_order = np.lexsort((pairs, radix))
    row_idx = np.repeat(np.arange(n_rows), pc.list_value_length(links))
    positions, occurrences = np.unique(
        np.argsort(sort_order)[encoded.indices] * n_rows + row_idx, return_counts=True
    )
    entries = np.column_stack(
        [pairs, np.bincount(encoded.indices), np.zeros_like(pairs)]
    )[sort_order]
    for digit in np.unique(radix):
        start, stop = np.searchsorted(radix[sort_order], [digit, digit + 1])
        run_slice = slice(*np.searchsorted(positions, [start * n_rows, stop * n_rows]))
        records = np.concatenate(
            [
                np.diff(positions[run_slice], prepend=start * n_rows),
                occurrences[run_slice],
            ]
        )
        yield {
            "radix": digit,
            "pairs": _compress_array(entries[start:stop], "<i8"),
            "records": _compress_array(records, "<u4"),
        }


def _spill_blocks(
    link: Linker, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        documents = pa.RecordBatch.from_struct_array(batch["row"])
        for chunk in chunk_by_size(documents["text"], block_bytes):
            (results, links), passthrough = link(documents["text"][chunk]), documents[
                chunk
            ].drop_columns("text")
            columns = [
                *passthrough.columns,
                *results.columns,
                pc.list_value_length(links).cast(pa.int64()),
            ]
            rows = pa.StructArray.from_arrays(
                columns, [*passthrough.schema.names, *results.schema.names, "n_links"]
            )
            runs = pa.array(
                [list(_build_runs(links))], pa.list_(pa.struct(_RUN_FIELDS))
            )
            yield pa.record_batch(
                {"rows": to_list_array(rows, [len(rows)]), "runs": runs}
            )


def _merge(runs: pa.Table) -> pa.Table:
    sorted_entries = heapq.merge(*map(_iter_entries, runs["pairs"].to_pylist()))
    merged = []
    for _, b_id_entries in groupby(sorted_entries, lambda entry: entry[0] >> ID_BITS):
        counts = {
            pair: sum(map(itemgetter(1), pair_entries))
            for pair, pair_entries in groupby(b_id_entries, itemgetter(0))
        }
        max_count = max(counts.values())
        merged += [(pair, count, max_count) for pair, count in counts.items()]
    return (
        runs[:1]
        .select(["radix", "number"])
        .append_column("pairs", [[_compress_array(np.array(merged), "<i8")]])
    )


def _compute_contributions(
    merged: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = {radix: _read_entry_columns(run) for radix, run in merged.value.items()}
    for batch in batches:
        for rows, runs in zip(batch["rows"], batch["runs"]):
            n_best, count_sum = np.zeros((2, len(rows)), np.int64)
            for run in runs.as_py():
                pairs, counts, max_counts = totals[run["radix"]]
                deltas, occurrences = (
                    _decompress_array(run["records"], "<u4")
                    .astype(np.int64)
                    .reshape(2, -1)
                )
                pair_idx, row_idx = np.divmod(deltas.cumsum(), len(rows))
                entry_idx = np.searchsorted(
                    pairs, _read_entry_columns(run["pairs"])[0]
                )[pair_idx]
                np.add.at(
                    n_best, row_idx, occurrences * (counts == max_counts)[entry_idx]
                )
                np.add.at(count_sum, row_idx, occurrences * counts[entry_idx])
            yield pa.record_batch(
                {"row": rows.values, "n_best": n_best, "count_sum": count_sum}
            )


def _list_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pairs, counts, max_counts in map(
            _read_entry_columns, batch["pairs"].to_pylist()
        ):
            b_ids, a_ids = np.divmod(pairs, 2**ID_BITS)
            yield pa.record_batch(
                {
                    "a_id": a_ids,
                    "b_id": b_ids,
                    "count": counts,
                    "is_best": counts == max_counts,
                }
            )


class LinkCounts(NamedTuple):
    """The spilled ``blocks`` of a corpus and the ``merged`` run of each partition, both in shared storage."""

    blocks: DataFrame
    merged: DataFrame

    def by_pair(self) -> DataFrame:
        """Return the ``count`` per ``a_id`` and ``b_id``. ``is_best`` flags the most frequent pairs for each ``b_id``."""
        return self.merged.mapInArrow(
            _list_pairs, "a_id bigint, b_id bigint, count bigint, is_best boolean"
        )

    def by_row(self) -> DataFrame:
        """Return the rows without ``text``, adding ``n_links``, ``n_best`` (links whose pair ``is_best``) and ``count_sum``.

        The merged runs are broadcast. When two tokens end at the same offset, one is a suffix of the other, so the
        number of pairs is at most twice the combined byte size of the vocabularies, regardless of corpus size.
        """
        merged = {radix: bytes(run) for radix, run in self.merged.collect()}
        contributions_fn = partial(
            _compute_contributions,
            self.blocks.sparkSession.sparkContext.broadcast(merged),
        )
        schema = StructType().add(
            "row", self.blocks.schema["rows"].dataType.elementType
        )
        scored = self.blocks.mapInArrow(
            contributions_fn,
            schema.add("n_best", LongType()).add("count_sum", LongType()),
        )
        return scored.select("row.*", "n_best", "count_sum")


def count_links(
    documents: DataFrame,
    link: Linker,
    result_schema: str,
    block_bytes: int = 2**21,
    fan_in: int = 128,
) -> LinkCounts:
    """Count the links that ``link`` finds in the texts, treating nulls and invalid UTF-8 as empty.

    ``result_schema`` is the DDL for the linker's result columns. These are spilled with the records, along with
    every input column except ``text``. A block holds up to ``block_bytes`` of text plus one row, and each merge
    reads about ``fan_in`` runs; neither setting affects the counts.
    """
    if fan_in < 2:
        raise ValueError("a merge must read at least two runs")
    added_fields = StructType.fromDDL(f"{result_schema}, n_links bigint")
    text = F.coalesce(F.try_validate_utf8("text"), F.lit(""))
    rows = documents.drop(*added_fields.names, "n_best", "count_sum").withColumn(
        "text", text
    )
    row_type = StructType([*rows.drop("text").schema, *added_fields]).toNullable()
    schema = (
        StructType()
        .add("rows", ArrayType(row_type))
        .add("runs", DataType.fromDDL(_RUNS_SCHEMA))
    )
    blocks = rows.selectExpr("struct(*) AS row").mapInArrow(
        partial(_spill_blocks, link, block_bytes), schema
    )
    blocks, n_blocks = materialize_with_count(blocks)

    def merge_runs(runs: DataFrame, group_expr: str) -> DataFrame:
        grouped = runs.withColumn("number", F.expr(group_expr)).groupBy(
            "radix", "number"
        )
        return grouped.applyInArrow(_merge, "radix int, number bigint, pairs binary")

    n_runs = max(ceil(n_blocks / fan_in), 1)
    spilled_runs = blocks.selectExpr(
        "inline(arrays_zip(runs.radix, runs.pairs)) AS (radix, pairs)"
    )
    runs = merge_runs(
        spilled_runs, f"pmod(xxhash64(monotonically_increasing_id()), {n_runs})"
    )
    while n_runs > 1:
        runs, n_runs = merge_runs(runs, f"number DIV {fan_in}"), ceil(n_runs / fan_in)
    return LinkCounts(blocks, materialize(runs.drop("number")))
