"""A copy of the raw chain tables, clustered by contract address instead of ingestion order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hexloom.plans.parallel import run_concurrently
from hexloom.sources.raw import Chain
from hexloom.sources.stored import StoredTable

BUCKETS_SETTING = "spark.hexloom.addressBuckets"
ROW_GROUP_SIZE_SETTING = "spark.hexloom.historyGroupRows"

_DEFAULT_BUCKETS = 4
_DEFAULT_ROW_GROUP_SIZE = 20_000
_ADDRESS_COLUMNS = {
    "logs": "address",
    "transactions": "to_address",
    "traces": "to_address",
}


def address_bucket_expr(spark: SparkSession, address_column: str) -> str:
    """Return the SQL expression that buckets a new table by address. A table's bucket count is fixed at creation."""
    return f"pmod(hash({address_column}), {int(spark.conf.get(BUCKETS_SETTING, str(_DEFAULT_BUCKETS)))})"


def _sync_history_table(copy: StoredTable, rows: DataFrame) -> None:
    """Append rows loaded after the watermark, or do a full refresh if the row count up to the watermark changed."""
    watermark = copy.notes.get("until")
    is_new = (
        "false" if watermark is None else f"loaded_at > timestamp_micros({watermark})"
    )
    total_count, new_count, new_watermark = rows.selectExpr(
        "count(*)", f"count_if({is_new})", "unix_micros(max(loaded_at))"
    ).first()
    if total_count - new_count != copy.notes.get("total"):
        copy.overwrite(rows, total=total_count, until=new_watermark)
    elif new_count:
        copy.append(rows.where(is_new), total=total_count, until=new_watermark)


def _bloom_filter_options(spark: SparkSession, address_column: str) -> dict[str, str]:
    """Return Parquet options for small row groups, with a Bloom filter where addresses are not dictionary-encoded."""
    row_group_size = spark.conf.get(
        ROW_GROUP_SIZE_SETTING, str(_DEFAULT_ROW_GROUP_SIZE)
    )
    return {
        "parquet.block.row.count.limit": row_group_size,
        f"parquet.bloom.filter.enabled#{address_column}": "true",
        f"parquet.bloom.filter.expected.ndv#{address_column}": row_group_size,
    }


class ContractHistory:
    """A stored copy of the chain tables, bucketed and sorted by address. Syncs from ``chain`` if one is given.

    In the raw tables, a contract's rows are spread across all files. Here they occupy a few row groups in one
    bucket's files, so a scan for a list of contracts can skip all other row groups.
    """

    def __init__(self, spark: SparkSession, folder: str, chain: Chain | None = None):
        def open_history_table(name: str, address_column: str) -> StoredTable:
            bucket_expr = address_bucket_expr(spark, address_column)
            options = _bloom_filter_options(spark, address_column)
            return StoredTable(
                spark,
                f"{folder}/{name}",
                bucket_expr,
                [address_column],
                parquet_options=options,
            )

        self.copies = [
            open_history_table(name, address_column)
            for name, address_column in _ADDRESS_COLUMNS.items()
        ]
        if chain is not None:
            run_concurrently(
                spark,
                [
                    partial(_sync_history_table, table, df)
                    for table, df in zip(self.copies, chain)
                ],
            )

    def of(self, contracts: DataFrame) -> Chain:
        """Read only the buckets that contain a ``contract_address`` from ``contracts``."""
        buckets = self.copies[0].partitions_of(
            contracts.selectExpr("contract_address AS address")
        )
        return Chain(*(table.read(buckets) for table in self.copies))
