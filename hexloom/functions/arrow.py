"""Arrow UDF wrappers for the few helpers that run in Python on the executors."""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import hexloom.functions

# Pickle the helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(hexloom.functions)

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_VALUES_PER_CHUNK = 10_000
_DOCUMENTS_PER_CHUNK = 50
_BYTES_PER_SLICE = 2**20
_BYTES_PER_BATCH = 4 * 2**20


def limit_arrow_batch_bytes(rows: DataFrame) -> DataFrame:
    """Cap Arrow batches sent to Python at a few MiB, unless the session already sets a limit.

    By default a batch grows with its partition up to 64 MiB, and every worker holds two. Spark reads
    the limit only when a job runs, so the setting is left in place on the session.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_BYTES_CONF, None) is None:
        conf.set(BATCH_BYTES_CONF, str(_BYTES_PER_BATCH))
    return rows


def call_udf_once(
    function: Callable[..., pa.Array], return_type: DataType | str, *columns: Column
) -> Column:
    """Call an Arrow UDF once per row.

    The UDF is marked nondeterministic only because Spark would otherwise evaluate it a second time
    for a filter on its result.
    """
    return F.arrow_udf(function, return_type).asNondeterministic()(*columns)


def _compute_per_distinct_value(
    batch_fn: Callable[[Sequence], list],
    values: pa.Array,
    arrow_type: pa.DataType,
    chunk_size: int,
) -> pa.Array:
    """Apply ``batch_fn`` to distinct values in chunks, converting each result to Arrow immediately to save memory."""
    encoded = values.dictionary_encode()
    chunks = batched(encoded.dictionary.to_pylist(), chunk_size)
    results = pa.chunked_array(
        [pa.array(batch_fn(chunk), arrow_type) for chunk in chunks], arrow_type
    )
    return results.combine_chunks().take(encoded.indices)


def _slices(documents: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into zero-copy slices. A document above the size limit gets its own slice."""
    if len(documents) <= 1 or documents.nbytes <= _BYTES_PER_SLICE:
        yield documents
    else:
        yield from _slices(documents[: len(documents) // 2])
        yield from _slices(documents[len(documents) // 2 :])


def map_distinct(
    batch_fn: Callable[[Sequence], list], column: Column, return_type: str
) -> Column:
    """Apply ``batch_fn`` to the distinct values of each Arrow batch, propagating nulls.

    Signatures and types are heavily duplicated, so most rows need no Python evaluation.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(values: pa.Array) -> pa.Array:
        return _compute_per_distinct_value(
            batch_fn, values, arrow_type, _VALUES_PER_CHUNK
        )

    apply.__name__ = batch_fn.__name__.lstrip("_")
    return call_udf_once(apply, spark_type, column)


def map_documents(
    batch_fn: Callable[[Sequence], list],
    column: Column,
    return_type: str,
    chunk_size: int = _DOCUMENTS_PER_CHUNK,
) -> Column:
    """Apply ``batch_fn`` like ``map_distinct``, but for large values such as ABIs.

    Each batch is processed in slices, and a slice's results are yielded before the next one starts. Apart
    from the batch itself, a worker therefore holds only one slice's copies and results in memory.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for documents in _slices(batch):
                yield _compute_per_distinct_value(
                    batch_fn, documents, arrow_type, chunk_size
                )

    apply.__name__ = batch_fn.__name__.lstrip("_")
    return call_udf_once(apply, spark_type, column)
