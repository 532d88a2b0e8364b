"""Analytics built on the ABI catalog and decoded on-chain data."""
