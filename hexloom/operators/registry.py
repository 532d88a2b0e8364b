"""Deduplicate, parse and validate the ABI registry.

A *pair* is a distinct combination of contract address and ABI text. An address with two ABIs has two pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.functions.arrow import limit_arrow_batch_bytes

PAIR_KEY = ["contract_address", "abi_id"]


def deduplicate_registry(registry: DataFrame) -> DataFrame:
    """Return one row per pair, with the ABI's SHA-256 as ``abi_id``, its row count and its earliest load time.

    Input that is already deduplicated is returned unchanged.
    """
    if "abi_id" in registry.columns:
        return registry
    return registry.groupBy("contract_address", "abi").agg(
        F.expr("sha2(abi, 256) AS abi_id"),
        F.expr("count(*) AS copies"),
        F.expr("min(loaded_at) AS first_loaded_at"),
    )


def get_addresses_with_abi(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct addresses that have a valid ABI."""
    return parsed_df.where("reason IS NULL").select("contract_address").distinct()


def explode_entries(parsed_df: DataFrame) -> DataFrame:
    """Return one row per ``entry`` of every valid ABI, with its position as ``entry_index``."""
    entries = parsed_df.selectExpr(
        "* EXCEPT (entries)", "posexplode(entries) AS (_place, entry)"
    )
    return entries.selectExpr("* EXCEPT (_place)", "bigint(_place) AS entry_index")
