"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hexloom.functions.arrow import call_udf_once


def chunk_by_size(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return slices that group non-null texts into chunks of at most ``chunk_bytes`` bytes plus one text."""
    lengths = pc.binary_length(texts).to_numpy()
    chunk_starts = find_run_starts(lengths_to_offsets(lengths)[:-1] // chunk_bytes)
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    chunk_bytes: int = 2**20
) -> Column:
    """Apply ``func`` to chunks of rows, sized by the byte length of the texts in the first column."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        results = [
            func(*(array[chunk] for array in arrays))
            for chunk in chunk_by_size(arrays[0], chunk_bytes)
        ]
        return pa.chunked_array(
            [result.cast(arrow_type) for result in results], arrow_type
        ).combine_chunks()

    return call_udf_once(apply_in_chunks, spark_type, *columns)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by an integer key to about ``target_rows`` rows, keeping equal keys in one batch."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        key_starts = find_run_starts(batch[key].to_numpy())
        batch_starts = key_starts[find_run_starts(key_starts // target_rows)].tolist()
        yield from (batch[start:stop] for start, stop in pairwise(batch_starts))
        pending = [batch[start:] for start in batch_starts[-1:]]
    yield from pending


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where any key array differs from its previous element, including index 0."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a column of numeric lists into one NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def vectorized_bisect(
    low: np.ndarray,
    high: np.ndarray,
    is_before: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Binary search many ranges at once, returning the first position in each that is not before its target.

    ``is_before(active, positions)`` receives the indices of the unfinished searches and a position to test for each.
    """
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        before = is_before(active, middle)
        low[active[before]] = middle[before] + 1
        high[active[~before]] = middle[~before]
        active = active[low[active] < high[active]]
    return low


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values uniformly and bijectively with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
