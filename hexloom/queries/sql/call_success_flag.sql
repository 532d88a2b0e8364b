WITH calls AS (
    SELECT to_address AS contract_address, hash AS txn_hash, block_number AS txn_block_number,
           transaction_index AS txn_index, NULL AS error, input
    FROM chain_transactions
    UNION ALL
    SELECT to_address, transaction_hash, block_number, transaction_index, error, input
    FROM chain_traces
)
SELECT contract_address, txn_block_number, txn_hash, txn_index, error IS NULL AS success
FROM calls
