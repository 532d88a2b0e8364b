"""Queries on tokens, NFTs, liquidity pools and the transfer graph."""

from pyspark.sql import DataFrame, SparkSession

from hexloom.analytics import minted_funds, pools, tokens, transfer_graph
from hexloom.queries.common import DataFolder


def token_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, well-formed token transfers from all contracts, with exact amounts."""
    transfers = tokens.transfers(
        DataFolder(spark, data_dir).logs, "transaction_hash", "block_timestamp"
    )
    return transfers.selectExpr("token", "* EXCEPT (token)")


def token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact net balance per token and holder."""
    return tokens.compute_balances(tokens.transfers(DataFolder(spark, data_dir).logs))


def token_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holder's running balance by block, for point-in-time lookups."""
    return tokens.compute_balance_history(
        tokens.transfers(DataFolder(spark, data_dir).logs)
    )


def token_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transfers, wallets, volume, mints, burns and net supply per token and day."""
    return tokens.compute_daily_activity(DataFolder(spark, data_dir).logs)


def top_token_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten holders of each token, with their ownership share."""
    return tokens.get_top_holders(tokens.transfers(DataFolder(spark, data_dir).logs))


def latest_allowances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active token allowances, flagging unlimited ones."""
    return tokens.get_active_allowances(DataFolder(spark, data_dir).logs)


def collectible_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current owner of each NFT."""
    return tokens.get_current_owners(DataFolder(spark, data_dir).logs)


def reconcile_transfer_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile successful transfer calls with their events to detect no-op and fee-on-transfer tokens."""
    data = DataFolder(spark, data_dir)
    return tokens.reconcile_transfers(data.calls, data.logs)


def pool_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily open, high, low and close (OHLC) prices for each pool."""
    return pools.compute_daily_prices(DataFolder(spark, data_dir).logs)


def swaps_with_prior_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each swap to the pool's pre-transaction reserves, and compute its share of those reserves."""
    return pools.join_swaps_with_reserves(DataFolder(spark, data_dir).logs)


def transfer_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wallets into the connected components of the transfer graph."""
    return transfer_graph.connected_components(
        transfer_graph.build_payment_edges(DataFolder(spark, data_dir).logs)
    )


def transfer_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's PageRank in the transfer graph."""
    return transfer_graph.page_rank(
        transfer_graph.build_payment_edges(DataFolder(spark, data_dir).logs)
    )


def trace_minted_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the wallets that newly minted tokens could have reached, with the minimum hop count."""
    return minted_funds.reach_of_mints(DataFolder(spark, data_dir).logs)
