"""A set-containment join that avoids a cross join and never collects a set into a single row."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.operators.lookup import Lookup
from hexloom.operators.ordering import number_rows
from hexloom.sources.workspace import checkpoint

_INITIAL_CANDIDATES = 64
_CANDIDATE_GROWTH_FACTOR = 4


def _summarize_sets(members: DataFrame) -> DataFrame:
    """Compute the ``size``, 180-bit ``fingerprint`` and 64-bit Bloom ``mask`` of each owner's set."""
    digest_sums = ", ".join(
        f"sum(CAST(conv(substr(digest, {start}, 15), 16, 10) AS DECIMAL(19, 0)))"
        for start in (1, 16, 31)
    )
    return (
        members.selectExpr("*", "sha2(item, 256) AS digest")
        .groupBy("owner")
        .agg(
            F.expr("count(*) AS size"),
            F.expr(f"concat_ws('-', {digest_sums}) AS fingerprint"),
            F.expr("bit_or(shiftleft(1L, int(pmod(xxhash64(item), 64)))) AS mask"),
        )
    )


def _deduplicate_sets(members: DataFrame, summaries: DataFrame) -> DataFrame:
    min_owners = summaries.groupBy("fingerprint", "size", "mask").agg(
        F.min("owner").alias("owner")
    )
    return checkpoint(members.join(min_owners, "owner"))


def _find_best_match(
    queries: DataFrame,
    batch: DataFrame,
    query_items: DataFrame,
    candidate_items: DataFrame,
) -> DataFrame:
    """Return each query's smallest superset among the candidates in ``batch`` that contain its rarest item."""
    pairs = (
        Lookup.of(batch)
        .join(queries, ["item"])
        .where("mask & offer_mask = mask AND size <= offer.size")
    )
    return (
        pairs.select("fingerprint", "offer")
        .join(query_items, "fingerprint")
        .join(candidate_items, ["offer", "item"], "left_semi")
        .groupBy("fingerprint", "size", "offer")
        .count()
        .where("count = size")
        .groupBy("fingerprint")
        .agg(F.min("offer").alias("offer"))
    )


def find_smallest_supersets(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find the smallest candidate set that contains each query set, breaking ties by lowest owner.

    Both inputs are distinct ``(owner, item)`` rows. The result has ``owner``, ``size``,
    ``match_owner`` and ``match_size``; the last two are null if there is no superset.

    Identical sets are deduplicated. A superset must contain the query's rarest item, so the smallest
    candidates with that item are tested first. Unmatched queries move on to exponentially larger
    batches, so that no query is joined to many more candidates than it takes to find its match.
    """
    queries = checkpoint(queries)
    candidates = checkpoint(candidates)
    query_summaries = checkpoint(_summarize_sets(queries))
    query_items = _deduplicate_sets(queries, query_summaries)
    candidate_items = _deduplicate_sets(
        candidates, _summarize_sets(candidates)
    ).selectExpr("item", "struct(size, owner) AS offer", "mask AS offer_mask")

    item_counts = Lookup.of(
        candidate_items.groupBy("item").agg(F.expr("count(*) AS supply"))
    )
    pending = checkpoint(
        item_counts.join(query_items, ["item"], "left")
        .groupBy("fingerprint", "size", "mask")
        .agg(F.expr("min(struct(coalesce(supply, 0) AS supply, item)) AS rarest"))
        .selectExpr("fingerprint", "size", "mask", "rarest.*")
    )
    eligible = Lookup.of(pending.select("item").distinct()).join(
        candidate_items, ["item"], "left_semi"
    )
    ranked = number_rows(eligible, ["offer"], "place", within=["item"])
    batch_matches = []
    prev_max_rank = 0
    max_rank = _INITIAL_CANDIDATES
    while not batch_matches or not pending.isEmpty():
        batch = ranked.where(f"place > {prev_max_rank} AND place <= {max_rank}")
        batch_matches.append(
            checkpoint(_find_best_match(pending, batch, query_items, candidate_items))
        )
        pending = checkpoint(
            pending.where(f"supply > {max_rank}").join(
                batch_matches[-1], "fingerprint", "left_anti"
            )
        )
        prev_max_rank = max_rank
        max_rank = max_rank * _CANDIDATE_GROWTH_FACTOR
    matches = Lookup.of(reduce(DataFrame.union, batch_matches))
    return matches.join(query_summaries, ["fingerprint"], "left").selectExpr(
        "owner", "size", "offer.owner AS match_owner", "offer.size AS match_size"
    )
