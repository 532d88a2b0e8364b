-- DuckDB: the distinct calls of transactions and traces, with a success flag.
SELECT DISTINCT *, error IS NULL AS success
FROM (
    SELECT to_address, transaction_hash, block_number, transaction_index, error, input FROM chain_traces
    UNION ALL
    SELECT to_address, hash, block_number, transaction_index, NULL, input FROM chain_transactions
) AS calls (contract_address, txn_hash, txn_block_number, txn_index, error, input)
