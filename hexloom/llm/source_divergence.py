"""Measure the divergence between the term distributions of sources within each language.

A term's probability in a source depends only on its count there, and a source has few distinct counts. Terms
are therefore indexed, and each source stores one bitset of term indices per count. For two sources, the AND of
two bitsets gives the terms with that pair of counts, and their total divergence is its popcount times the
divergence of one term. A source's zero-count bitset is the complement of the union of its other bitsets.

A bitset is stored as its non-zero 64-bit *words*, one per row, so no group ever holds more than 64 terms.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.llm.batches import to_list_array, chunk_by_size, find_run_starts
from hexloom.llm.frames import materialize, materialize_with_count
from hexloom.llm.words import ASCII_NON_LETTERS, split_words
from hexloom.operators.lookup import Lookup
from hexloom.operators.ordering import top_per_key

SCALE = 10**9

_GROUP = ["lang", "source"]
_TERM_COUNTS_SCHEMA = "lang string, term string, documents bigint, sources array<string>, counts array<int>"
_CHUNK_BYTES = 2**23
_CELLS_PER_SHARD = 100_000


def _count_chunk_terms(documents: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per language and term, with its document frequency and its count in each source."""
    documents = documents.sort_by([(name, "ascending") for name in _GROUP])
    langs, sources = (
        documents[name].dictionary_encode().indices.to_numpy() for name in _GROUP
    )
    words = split_words(documents["text"], ASCII_NON_LETTERS)
    term_doc_keys = words.ids.astype(np.int64) << 32 | np.repeat(
        np.arange(len(documents)), np.diff(words.offsets)
    )
    term_doc_keys, counts = np.unique(term_doc_keys, return_counts=True)
    term_ids = term_doc_keys >> 32
    rows = term_doc_keys & (2**32 - 1)
    term_starts = find_run_starts(term_ids, langs[rows])
    source_starts = find_run_starts(term_ids, langs[rows], sources[rows])
    n_sources = np.diff(
        np.searchsorted(source_starts, term_starts), append=len(source_starts)
    )
    return pa.record_batch(
        {
            "lang": documents["lang"].take(rows[term_starts]),
            "term": words.vocabulary.take(term_ids[term_starts])
            .cast(pa.binary())
            .view(pa.string()),
            "documents": np.diff(term_starts, append=len(term_doc_keys)),
            "sources": to_list_array(
                documents["source"].take(rows[source_starts]), n_sources
            ),
            "counts": to_list_array(
                np.add.reduceat(counts, source_starts).astype(np.int32), n_sources
            ),
        }
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            _count_chunk_terms(batch[chunk])
            for chunk in chunk_by_size(batch["text"], _CHUNK_BYTES)
        )


def _count_terms_by_source(documents: DataFrame, min_documents: int) -> DataFrame:
    """Compute each retained term's ``count`` per source containing it, and its ``lang_count``, in one shuffle."""
    partial_counts_df = documents.mapInArrow(
        _count_terms, _TERM_COUNTS_SCHEMA
    ).repartition("lang", "term")
    counts_df = partial_counts_df.selectExpr(
        "lang", "term", "documents", "counts", "posexplode(sources) AS (place, source)"
    )
    counts_df = counts_df.groupBy("lang", "term", "source").agg(
        F.expr("sum(counts[place]) AS count"),
        F.expr("sum(IF(place = 0, documents, 0)) AS documents"),
    )
    term_window = "OVER (PARTITION BY lang, term)"
    counts_df = counts_df.selectExpr(
        "*",
        f"sum(count) {term_window} AS lang_count",
        f"sum(documents) {term_window} AS lang_documents",
    )
    return counts_df.where(f"lang_documents >= {min_documents:d}").drop(
        "documents", "lang_documents"
    )


def _build_count_bitsets(counts_df: DataFrame, n_rows: int) -> DataFrame:
    """Build a term bitset for each source and non-zero count, with one row per 64-bit word.

    Terms are indexed within shards by descending count, since terms of similar frequency fill the same few bitsets.
    """
    shard_sql = f"pmod(xxhash64(term), {max(ceil(n_rows / _CELLS_PER_SHARD), 1)})"
    index_sql = "dense_rank() OVER (PARTITION BY lang, shard ORDER BY lang_count DESC, term) - 1"
    indexed_df = counts_df.selectExpr("*", f"{shard_sql} AS shard").selectExpr(
        "*", f"{index_sql} AS number"
    )
    by_word = indexed_df.groupBy(
        *_GROUP, "count", "shard", F.expr("number DIV 64 AS word")
    )
    return by_word.agg(F.expr("bit_or(shiftleft(1L, number % 64)) AS bits"))


def _compute_source_masses(
    documents: DataFrame, bitsets_df: DataFrame, vocab_df: DataFrame
) -> DataFrame:
    """Return every source with its total smoothed count (``mass``) and that of its language (``lang_mass``)."""
    totals_df = bitsets_df.selectExpr(
        *_GROUP, "count * bit_count(bits) AS total"
    ).union(documents.select(*_GROUP, F.lit(0)))
    vocab_sizes_df = vocab_df.groupBy("lang").agg(
        F.expr("sum(bit_count(terms)) AS size")
    )
    sources_df = (
        totals_df.groupBy(*_GROUP)
        .agg(F.expr("sum(total) AS total"))
        .join(vocab_sizes_df, "lang", "left")
    )
    return sources_df.selectExpr(
        *_GROUP,
        "total + size AS mass",
        "sum(total) OVER (PARTITION BY lang) + size AS lang_mass",
    )


def _smoothed_share_sql(count: str, mass: str) -> str:
    return f"1 + (CAST({count} + 1 AS DECIMAL(20, 0)) * {SCALE}) DIV {mass}"


def _divergence_sql(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) DIV {q})"


def _compute_pair_divergences(
    bitsets_df: DataFrame, vocab_df: DataFrame, source_masses: Lookup
) -> DataFrame:
    join_keys = ["lang", "shard", "word"]
    present_df = bitsets_df.groupBy(*join_keys, "source").agg(
        F.expr("bit_or(bits) AS present")
    )
    coverage_df = (
        source_masses.select(*_GROUP)
        .join(vocab_df, ["lang"])
        .join(present_df, [*join_keys, "source"], "left")
    )
    zero_counts_df = coverage_df.selectExpr(
        *join_keys, "source", "0L AS count", "terms & ~coalesce(present, 0) AS bits"
    )
    probs_df = source_masses.join(
        bitsets_df.unionByName(zero_counts_df.where("bits != 0")), _GROUP
    )
    probs_df = materialize(
        probs_df.selectExpr(
            *join_keys, "source", "bits", f"{_smoothed_share_sql('count', 'mass')} AS p"
        )
    )

    # The join fans out, so fix the partition count to stop AQE from coalescing its small input partitions.
    n_partitions = int(bitsets_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probs_df = probs_df.repartition(n_partitions, *join_keys)
    other_probs_df = probs_df.selectExpr(
        *join_keys, "source AS item", "bits AS item_bits", "p AS q"
    )
    overlaps_df = probs_df.join(other_probs_df.hint("merge"), join_keys).where(
        "bits & item_bits != 0"
    )
    divergences_df = overlaps_df.selectExpr(
        *_GROUP,
        "item",
        f"bit_count(bits & item_bits) * {_divergence_sql('p', 'q')} AS value",
    )
    all_pairs_df = source_masses.select("lang", "source AS item").join(
        source_masses.rows.select(_GROUP), ["lang"]
    )
    divergences_df = divergences_df.unionByName(
        all_pairs_df.selectExpr("*", "0L AS value")
    ).where("source != item")
    return divergences_df.groupBy(*_GROUP, "item").agg(F.expr("sum(value) AS value"))


def _compute_term_divergences(counts_df: DataFrame, source_masses: Lookup) -> DataFrame:
    probs_df = source_masses.join(counts_df, _GROUP).selectExpr(
        *_GROUP,
        "term",
        f"{_smoothed_share_sql('count', 'mass')} AS p",
        f"{_smoothed_share_sql('lang_count', 'lang_mass')} AS q",
    )
    return probs_df.where("p > q").selectExpr(
        *_GROUP, "term AS item", f"{_divergence_sql('p', 'q')} AS value"
    )


def rank_source_divergence(
    documents: DataFrame, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """For each ``lang`` and ``source``, rank the other sources and its overrepresented terms by divergence.

    Terms are runs of letters and non-ASCII characters, with A to Z lowercased. Each language retains the terms
    in at least ``min_documents`` of its rows. A term's probability p is its add-one smoothed frequency in integer
    billionths, plus one. Its divergence from q is ``(p - q)² / q``, rounded down. All arithmetic is exact.

    When ``part`` is ``pair``, ``item`` is another source in the language and ``value`` is the sum over all retained
    terms. When it is ``term``, ``item`` is a term that is more probable in the source than in the whole language,
    up to a ``rank`` of ``top_terms``. Rows are ranked by descending value, with ties broken by the item's bytes.

    Null texts, languages and sources are treated as empty strings. A source without terms is still compared, with
    values of 0 if its language retains none. Long texts are not truncated, duplicate rows count separately, other
    columns are ignored, and empty input gives empty output.
    """
    columns = [*_GROUP, "text"]
    documents = documents.select(
        [
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in columns
        ]
    )
    counts_df, n_rows = materialize_with_count(
        _count_terms_by_source(documents, min_documents)
    )
    bitsets_df = materialize(_build_count_bitsets(counts_df, n_rows))
    vocab_df = materialize(
        bitsets_df.groupBy("lang", "shard", "word").agg(F.expr("bit_or(bits) AS terms"))
    )
    source_masses = Lookup.of(_compute_source_masses(documents, bitsets_df, vocab_df))

    order_by = "value DESC, item"
    rank = F.expr(f"row_number() OVER (PARTITION BY lang, source ORDER BY {order_by})")
    pairs_df = _compute_pair_divergences(
        bitsets_df, vocab_df, source_masses
    ).withColumns({"rank": rank, "part": F.lit("pair")})
    terms_df = top_per_key(
        _compute_term_divergences(counts_df, source_masses),
        _GROUP,
        order_by,
        top_terms,
        "rank",
    ).withColumn("part", F.lit("term"))
    return pairs_df.unionByName(terms_df).selectExpr(
        *_GROUP, "part", "item", "value", "int(rank) AS rank"
    )
