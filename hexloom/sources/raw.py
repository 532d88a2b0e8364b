"""The raw input tables and their declared schemas."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType


class SchemaError(ValueError):
    """Raised when a source is missing a required column."""


@dataclass(frozen=True)
class RawTable:
    """The name and declared columns of an input table."""

    name: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    def path(self, folder: str) -> str:
        """Return the path to the table's Parquet file or directory under ``folder``."""
        return f"{folder}/{self.name}.parquet"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table from a data folder."""
        path = self.path(folder)
        return self.conform(
            spark.read.schema(self.file_schema(spark, path)).parquet(path)
        )

    def file_schema(self, spark: SparkSession, path: str) -> str:
        """Return the read schema for the Parquet files at ``path``.

        The file schema is validated first because Spark would silently fill missing columns with nulls.
        """
        array_columns = self._list_columns(spark.read.parquet(path).schema)
        return RawTable(
            self.name, self.columns | dict.fromkeys(array_columns, "array<string>")
        ).schema

    def conform(self, source: DataFrame) -> DataFrame:
        """Conform any batch or streaming DataFrame, such as a catalog table, to the declared schema."""
        array_columns = self._list_columns(source.schema)
        if source.dtypes == list(self.columns.items()):
            return source
        return source.selectExpr(
            *(
                (
                    f"array_join({column}, ',', '') AS {column}"
                    if column in array_columns
                    else f"CAST({column} AS {data_type}) AS {column}"
                )
                for column, data_type in self.columns.items()
            )
        )

    def _list_columns(self, source_schema: StructType) -> list[str]:
        """Return the declared columns that are arrays in the source. Raise ``SchemaError`` if any column is missing."""
        source_types = {field.name.lower(): field.dataType for field in source_schema}
        if missing := [column for column in self.columns if column not in source_types]:
            raise SchemaError(f"{self.name} lacks the columns {', '.join(missing)}")
        return [
            column
            for column in self.columns
            if isinstance(source_types[column], ArrayType)
        ]


_TIMESTAMP_COLUMNS = {"block_timestamp": "timestamp", "loaded_at": "timestamp"}

REGISTRY = RawTable(
    "deployed_contract_metadata",
    {"contract_address": "string", "abi": "string", "loaded_at": "timestamp"},
)
LOGS = RawTable(
    "chain_logs",
    {
        "address": "string",
        "topics": "string",
        "data": "string",
        "block_number": "bigint",
        "log_index": "bigint",
        "transaction_hash": "string",
        **_TIMESTAMP_COLUMNS,
    },
)
TRANSACTIONS = RawTable(
    "chain_transactions",
    {
        "hash": "string",
        "block_number": "bigint",
        "transaction_index": "bigint",
        "to_address": "string",
        "input": "string",
        **_TIMESTAMP_COLUMNS,
    },
)
TRACES = RawTable(
    "chain_traces",
    {
        "transaction_hash": "string",
        "block_number": "bigint",
        "transaction_index": "bigint",
        "to_address": "string",
        "input": "string",
        "error": "string",
        **_TIMESTAMP_COLUMNS,
    },
)
DELIVERIES = RawTable(
    "queue_messages",
    {
        "receipt_handle": "string",
        "message_id": "string",
        "body": "string",
        "sent_at": "timestamp",
        "received_at": "timestamp",
    },
)
VIEW_LIST = RawTable(
    "warehouse_views",
    {
        "table_name": "string",
        "table_schema": "string",
        "table_owner": "string",
        "created_at": "timestamp",
    },
)
REQUESTED_CONTRACTS = RawTable("requested_contracts", {"contract_address": "string"})
RUN_OPTIONS = RawTable(
    "run_options",
    {
        "run_id": "bigint",
        "view_namespace": "string",
        "drop_views": "boolean",
        "dry_run": "boolean",
        "contract_limit": "bigint",
        "min_logs": "bigint",
        "contract_list": "string",
    },
)

CHAIN_TABLES = (LOGS, TRANSACTIONS, TRACES)


class Chain(NamedTuple):
    """The three tables of on-chain activity: logs, transactions and traces."""

    logs: DataFrame
    transactions: DataFrame
    traces: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Chain":
        """Read the tables from a data folder."""
        return cls(*(table.read(spark, folder) for table in CHAIN_TABLES))

    def where(self, condition: str) -> "Chain":
        """Filter all three tables by a condition on their shared columns."""
        return Chain(*(df.where(condition) for df in self))
