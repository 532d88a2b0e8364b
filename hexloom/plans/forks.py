"""Retract stored calls from orphaned blocks after a chain reorganisation (reorg)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.operators.lookup import Lookup
from hexloom.plans.publication import Publication


def with_fork_status(calls: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add the ``canonical_block`` of each call's transaction, and a ``status``.

    The status is ``confirmed`` if the call is in the canonical block, ``retracted`` if it is in a
    different block, and ``unconfirmed`` if no transaction matches its hash.
    """
    blocks = transactions.groupBy(F.col("hash").alias("txn_hash")).agg(
        F.min("block_number").alias("canonical_block")
    )
    return calls.join(blocks, "txn_hash", "left").selectExpr(
        "*",
        """CASE WHEN canonical_block IS NULL THEN 'unconfirmed'
                WHEN canonical_block = txn_block_number THEN 'confirmed'
                ELSE 'retracted' END AS status""",
    )


def retract_calls(publication: Publication, transactions: DataFrame) -> int:
    """Move calls from orphaned blocks to the publication's ``retractions`` table, and return their count.

    Only hashes and block numbers are shuffled, and only affected partitions are rewritten.
    Retractions are written first and are deduplicated, so an interrupted run is safe to retry.
    """
    publication.refresh()
    table = publication.calls
    join_keys = ["txn_hash", "txn_block_number"]
    fork_statuses = with_fork_status(
        table.read().select(*join_keys).distinct(), transactions
    )
    orphaned = Lookup.of(fork_statuses.where("status = 'retracted'"))
    retracted = Lookup.of(orphaned.join(publication.current(table), join_keys)).rows
    publication.retractions.append(retracted)
    if partitions := table.partitions_of(retracted):
        table.append(
            orphaned.join(table.read(partitions), join_keys, "left_anti"),
            replacing=partitions,
        )
    return retracted.count()
