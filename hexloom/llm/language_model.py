"""Score texts with an n-gram model of the corpus, smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Each order interpolates its maximum-likelihood estimate with the next lower order, down to a uniform distribution::

    p[n] = weight[n][bucket] * count(n-gram) / count(context) + (1 - weight[n][bucket]) * p[n - 1]

Contexts are bucketed by the bit length of their counts. To fit the weights, a tenth of the training
text is *deleted* from the counts, and expectation-maximisation maximises its likelihood under the
*retained* split. Final scores use the counts of both splits.

The counts grow with the corpus, so they are never collected to the driver. Texts are packed into blocks,
and n-grams are sharded by their 64-bit hashes. A block requests each distinct n-gram from its shard
once, which reduces skew from frequent words, and receives the corpus-wide counts in the same order.
A shard holding a word that appears in every block still grows with the corpus, so requests to such
hot shards are salted across as many tasks as needed.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.llm.batches import (
    to_list_array,
    chunk_by_size,
    flatten_lists,
    lengths_to_offsets,
    find_run_starts,
    splitmix64,
)
from hexloom.llm.frames import materialize, text_or_empty
from hexloom.llm.words import split_words
from hexloom.operators.lookup import Lookup
from hexloom.sources.workspace import observe

_RETAINED, _DELETED, _HELD_OUT = range(3)
_DELETION_MODULUS = 10

_TEXT_START = np.uint64(1)
_TEXT_END = np.uint64(2)
_TOKENS_PER_SHARD = 2**20
_NUM_BUCKETS = 64
_BINS_PER_DOUBLING = 16
_BASE_SMOOTHING = 0.1

_REQUEST_SCHEMA = "block bigint, part int, n int, shard bigint, grams array<bigint>, counts array<int>"
_REPLY_SCHEMA = "block bigint, part int, n int, shard bigint, trained array<bigint>, retained array<bigint>, types bigint"
_SCORES_SCHEMA = "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


class _CorpusTotals(NamedTuple):
    """Text and token totals for a set of n-gram counts, plus the training vocabulary size."""

    texts: int
    tokens: int
    types: int


def _pack_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack texts of the same split into blocks, one row each. Word ids are byte-shuffled to compress better."""
    for batch in batches:
        for part in pc.unique(batch["part"]):
            rows = batch.filter(pc.equal(batch["part"], part))
            for chunk in chunk_by_size(rows["text"], block_bytes):
                words = split_words(rows["text"][chunk])
                list_lengths = [chunk.stop - chunk.start]
                yield pa.record_batch(
                    {
                        "part": pa.array([part]),
                        "doc_ids": to_list_array(rows["doc_id"][chunk], list_lengths),
                        "n_tokens": to_list_array(
                            np.diff(words.offsets) + 1, list_lengths
                        ),
                        "vocabulary": [words.vocabulary_hashes().tobytes()],
                        "words": [
                            zstandard.compress(
                                words.ids.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
                            )
                        ],
                    }
                )


def _hash_ngrams(block: pa.RecordBatch | pa.Table, order: int) -> Iterator[np.ndarray]:
    """For n from 1 to ``order``, yield the hashes of the n-grams ending at each token of a block."""
    offsets = lengths_to_offsets(flatten_lists(block["n_tokens"]))
    byte_planes = np.frombuffer(
        zstandard.decompress(block["words"][0].as_py()), np.uint8
    )
    is_word = np.ones(offsets[-1], bool)
    is_word[offsets[1:] - 1] = False
    tokens = np.full(offsets[-1], _TEXT_END)
    vocabulary = np.frombuffer(block["vocabulary"][0].as_py(), np.uint64)
    tokens[is_word] = vocabulary[byte_planes.reshape(4, -1).T.ravel().view(np.int32)]
    ngrams = tokens
    yield ngrams
    for _ in range(1, order):
        contexts = np.roll(ngrams, 1)
        contexts[offsets[:-1]] = _TEXT_START
        ngrams = splitmix64(contexts) + tokens
        yield ngrams


def _build_count_requests(
    order: int, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and counts by shard. Shards are hash ranges, which preserves sort order."""
    for block in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        for n, ngrams in enumerate(_hash_ngrams(block, order), 1):
            ngrams, counts = np.unique(ngrams, return_counts=True)
            shard_ids = ((ngrams >> 32) * shards >> 32).view(np.int64)
            starts = find_run_starts(shard_ids)
            sizes = np.diff(starts, append=len(ngrams))
            yield pa.record_batch(
                {
                    "block": pa.repeat(block["block"][0], len(starts)),
                    "part": pa.repeat(block["part"][0], len(starts)),
                    "n": np.full(len(starts), n, np.int32),
                    "shard": shard_ids[starts],
                    "grams": to_list_array(ngrams.view(np.int64), sizes),
                    "counts": to_list_array(counts.astype(np.int32), sizes),
                }
            )


def _build_reply_table(
    requests: pa.Table,
    ngram_idx: np.ndarray,
    trained_counts: np.ndarray,
    retained_counts: np.ndarray,
    first: int,
) -> pa.Table:
    """Build replies from the counts at ``ngram_idx``. Only block ``first`` gets the number of distinct training n-grams."""
    sizes = pc.list_value_length(requests["grams"]).to_numpy()
    is_deleted = requests["part"].to_numpy() == _DELETED
    return (
        requests.select(["block", "part", "n", "shard"])
        .append_column("trained", to_list_array(trained_counts[ngram_idx], sizes))
        .append_column(
            "retained",
            to_list_array(
                retained_counts[ngram_idx[np.repeat(is_deleted, sizes)]],
                sizes * is_deleted,
            ),
        )
        .append_column(
            "types",
            pa.array(
                (requests["block"].to_numpy() == first)
                * np.count_nonzero(trained_counts)
            ),
        )
    )


def _answer_shard(requests: pa.Table) -> pa.Table:
    """Aggregate one shard's n-gram counts and answer its requests."""
    _, ngram_idx = np.unique(flatten_lists(requests["grams"]), return_inverse=True)
    counts = flatten_lists(requests["counts"])
    part = np.repeat(
        requests["part"].to_numpy(), pc.list_value_length(requests["grams"]).to_numpy()
    )
    trained_counts = np.bincount(ngram_idx, counts * (part != _HELD_OUT)).astype(
        np.int64
    )
    retained_counts = np.bincount(ngram_idx, counts * (part == _RETAINED)).astype(
        np.int64
    )
    return _build_reply_table(
        requests,
        ngram_idx,
        trained_counts,
        retained_counts,
        requests["block"][0].as_py(),
    )


def _answer_salted_requests(requests: pa.Table, sums: pa.Table) -> pa.Table:
    """Answer the requests for one salt value from the shard's pre-aggregated counts."""
    ngram_idx = pc.index_in(pc.list_flatten(requests["grams"]), sums["gram"]).to_numpy()
    return _build_reply_table(
        requests,
        ngram_idx,
        sums["trained"].to_numpy(),
        sums["retained"].to_numpy(),
        sums["first"][0].as_py(),
    )


def _answer_count_requests(
    requests: DataFrame, n_blocks: int, requests_per_task: int
) -> DataFrame:
    """Answer all count requests, salting hot shards.

    A shard gets at most one request per block, so the skew check is skipped when there are few blocks.
    """
    shard_keys = ["n", "shard"]
    if n_blocks <= requests_per_task:
        return requests.groupBy(shard_keys).applyInArrow(_answer_shard, _REPLY_SCHEMA)
    requests = materialize(requests)
    shard_stats = requests.groupBy(shard_keys).agg(
        F.expr(f"ceil(count(*) / {requests_per_task}) AS salts"),
        F.expr("min(block) AS first"),
    )
    hot_shards = Lookup.of(shard_stats.where("salts > 1"))
    salted_requests = hot_shards.join(requests, shard_keys).selectExpr(
        "*", "pmod(xxhash64(block), salts) AS salt"
    )
    sums = (
        salted_requests.selectExpr(
            *shard_stats.columns,
            "part",
            "inline(arrays_zip(grams, counts)) AS (gram, count)",
        )
        .groupBy(*shard_stats.columns, "gram")
        .agg(
            F.expr(f"sum(IF(part != {_HELD_OUT}, count, 0)) AS trained"),
            F.expr(f"sum(IF(part = {_RETAINED}, count, 0)) AS retained"),
        )
    )
    replicated_sums = materialize(sums).selectExpr(
        "*", "explode(sequence(0, salts - 1)) AS salt"
    )
    salted_replies = (
        salted_requests.groupBy(*shard_keys, "salt")
        .cogroup(replicated_sums.groupBy(*shard_keys, "salt"))
        .applyInArrow(_answer_salted_requests, _REPLY_SCHEMA)
    )
    return (
        hot_shards.join(requests, shard_keys, "left_anti")
        .groupBy(shard_keys)
        .applyInArrow(_answer_shard, _REPLY_SCHEMA)
        .union(salted_replies)
    )


def _get_ngram_counts(
    block: pa.Table, replies: pa.Table, count_col: str, order: int
) -> list[np.ndarray]:
    """For each n, return the corpus-wide count of the n-gram ending at each token."""
    replies = replies.select(["n", "shard", count_col]).sort_by("shard")
    return [
        flatten_lists(replies.filter(pc.equal(replies["n"], n))[count_col])[
            np.unique(ngrams, return_inverse=True)[1]
        ]
        for n, ngrams in enumerate(_hash_ngrams(block, order), 1)
    ]


def _compute_ml_estimates(
    counts: Sequence[np.ndarray], text_starts: np.ndarray, totals: _CorpusTotals
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each n, return every token's maximum-likelihood estimate and context bucket."""
    estimates = []
    context_counts = np.full(len(counts[0]), totals.tokens)
    for ngram_counts in counts:
        estimates.append(
            (ngram_counts / np.maximum(context_counts, 1), np.frexp(context_counts)[1])
        )
        # Every word is followed by a token, so a context's count equals that of the matching (n-1)-gram.
        context_counts = np.roll(ngram_counts, 1)
        context_counts[text_starts] = totals.texts
    return estimates


def _interpolate(
    estimates: Sequence[tuple], weights: Sequence[np.ndarray], totals: _CorpusTotals
) -> np.ndarray | float:
    probability = 1 / (totals.types + 1)
    for (estimate, bucket), weight in zip(estimates, weights):
        probability = probability + weight[bucket] * (estimate - probability)
    return probability


def _count_deleted_tokens(
    weights: Sequence[np.ndarray],
    totals: _CorpusTotals,
    block: pa.Table,
    replies: pa.Table,
) -> pa.Table:
    """Count deleted tokens by bucket and by the ratio of the next order's estimate to the lower-order mixture.

    These counts are sufficient statistics for the next order's weights. Ratios are quantised to within
    about 2% to bound the number of groups.
    """
    counts = _get_ngram_counts(block, replies, "retained", len(weights) + 1)
    *lower_estimates, (estimate, bucket) = _compute_ml_estimates(
        counts, lengths_to_offsets(flatten_lists(block["n_tokens"]))[:-1], totals
    )
    with np.errstate(divide="ignore"):
        log2_ratio = np.log2(estimate / _interpolate(lower_estimates, weights, totals))
    ratio = np.exp2(np.round(log2_ratio * _BINS_PER_DOUBLING) / _BINS_PER_DOUBLING)
    tokens = pa.table({"bucket": bucket, "ratio": ratio})
    return tokens.group_by(["bucket", "ratio"], use_threads=False).aggregate(
        [([], "count_all")]
    )


def fit_weights(
    buckets: np.ndarray, ratios: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> np.ndarray:
    """Fit each bucket's interpolation weight by expectation-maximisation on the deleted token counts.

    A pseudo-count of two shrinks each bucket towards the global mean, so weights never reach 0 or 1
    and are defined for empty buckets. Bucket 0 holds the unseen contexts and always has weight 0.
    """
    counts = counts * (buckets > 0)
    bucket_sizes = np.bincount(buckets, counts, _NUM_BUCKETS)
    weights = np.full(_NUM_BUCKETS, 0.5)
    for _ in range(iterations):
        weighted_ratios = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            _NUM_BUCKETS,
        )
        weights = (
            expected_counts + 2 * (expected_counts.sum() + 1) / (bucket_sizes.sum() + 2)
        ) / (bucket_sizes + 2)
    weights[0] = 0
    return weights


def _score_block(
    weights: Sequence[np.ndarray],
    totals: _CorpusTotals,
    block: pa.Table,
    replies: pa.Table,
) -> pa.Table:
    n_tokens = flatten_lists(block["n_tokens"])
    text_starts = lengths_to_offsets(n_tokens)[:-1]
    counts = _get_ngram_counts(block, replies, "trained", len(weights))
    base_probability = (counts[0] + _BASE_SMOOTHING) / (
        totals.tokens + _BASE_SMOOTHING * (totals.types + 1)
    )
    probability = _interpolate(
        _compute_ml_estimates(counts, text_starts, totals), weights, totals
    )
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "held_out": np.full(
                len(text_starts), block["part"][0].as_py() == _HELD_OUT
            ),
            "n_tokens": n_tokens,
            "n_known": np.add.reduceat(counts[0] > 0, text_starts, dtype=np.int64),
            "train_tokens": np.full(len(text_starts), totals.tokens),
            "base_score": np.add.reduceat(np.log10(base_probability), text_starts),
            "score": np.add.reduceat(np.log10(probability), text_starts),
        }
    )


def score_texts(
    documents: DataFrame,
    is_training: Column,
    order: int = 2,
    block_bytes: int = 2**22,
    requests_per_task: int = 2**21,
) -> DataFrame:
    """Train an n-gram model on the rows where ``is_training`` is true, and score every row.

    Texts are split on ASCII whitespace, with A to Z lower-cased and an end-of-text token appended.
    The output has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (in-vocabulary tokens),
    ``train_tokens`` (total training tokens), ``base_score`` (log10 probability under an add-0.1
    unigram model), ``score`` (log10 probability under the n-gram model) and ``perplexity``.

    A null or empty text has only the end-of-text token, and long texts are not truncated. A null
    ``is_training`` is treated as false. Ids may be null or duplicated. Duplicate rows are all counted
    and get the same score; they go to the same deleted or retained split, so they do not inflate the
    weights. Without training text every score is 0. Other columns are ignored, and empty input returns
    no rows. Shards with more than ``requests_per_task`` requests are salted, which does not affect the result.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    training_part = F.when(
        F.pmod(F.xxhash64(text_or_empty()), _DELETION_MODULUS) == 0, _DELETED
    ).otherwise(_RETAINED)
    texts = documents.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.when(is_training, training_part).otherwise(_HELD_OUT).alias("part"),
    )
    id_type = texts.schema[0].dataType.simpleString()
    blocks, block_metrics = observe(
        texts.mapInArrow(
            partial(_pack_blocks, block_bytes),
            f"part int, doc_ids array<{id_type}>, n_tokens array<bigint>, vocabulary binary, words binary",
        ).selectExpr(
            "*",
            "monotonically_increasing_id() AS block",
            "reduce(n_tokens, 0L, (a, b) -> a + b) AS tokens",
        ),
        n_blocks="count(*)",
        all_tokens="coalesce(sum(tokens), 0)",
        trained_texts=f"coalesce(sum(IF(part != {_HELD_OUT}, size(doc_ids), 0)), 0)",
        trained_tokens=f"coalesce(sum(IF(part != {_HELD_OUT}, tokens, 0)), 0)",
        retained_texts=f"coalesce(sum(IF(part = {_RETAINED}, size(doc_ids), 0)), 0)",
        retained_tokens=f"coalesce(sum(IF(part = {_RETAINED}, tokens, 0)), 0)",
    )
    blocks = materialize(blocks)

    shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shards = max(
        block_metrics.get["all_tokens"] // _TOKENS_PER_SHARD, shuffle_partitions
    )
    requests = blocks.mapInArrow(
        partial(_build_count_requests, order, shards), _REQUEST_SCHEMA
    )
    replies = _answer_count_requests(
        requests, block_metrics.get["n_blocks"], requests_per_task
    )
    replies, reply_metrics = observe(
        replies, types="coalesce(sum(IF(n = 1, types, 0)), 0)"
    )
    replies = materialize(replies)
    retained_totals = _CorpusTotals(
        block_metrics.get["retained_texts"],
        block_metrics.get["retained_tokens"],
        reply_metrics.get["types"],
    )
    trained_totals = _CorpusTotals(
        block_metrics.get["trained_texts"],
        block_metrics.get["trained_tokens"],
        reply_metrics.get["types"],
    )

    def apply_per_block(condition: str, block_fn: partial, schema: str) -> DataFrame:
        cogrouped = (
            blocks.where(condition)
            .groupBy("block")
            .cogroup(replies.where(condition).groupBy("block"))
        )
        return cogrouped.applyInArrow(
            lambda block, block_replies: block_fn(block, block_replies), schema
        )

    weights = ()
    for _ in range(order):
        count_fn = partial(_count_deleted_tokens, weights, retained_totals)
        counts = apply_per_block(
            f"part = {_DELETED}", count_fn, "bucket int, ratio double, count_all bigint"
        )
        histogram = counts.groupBy("bucket", "ratio").sum("count_all").toArrow()
        histogram = histogram.sort_by([("bucket", "ascending"), ("ratio", "ascending")])
        weights += (fit_weights(*(column.to_numpy() for column in histogram.columns)),)
    scores = apply_per_block(
        "true",
        partial(_score_block, weights, trained_totals),
        f"doc_id {id_type}, {_SCORES_SCHEMA}",
    )
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
