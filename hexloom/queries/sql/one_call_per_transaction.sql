-- DuckDB: one call per contract, selector and transaction, where a failure wins.
SELECT
    contract_address,
    left(calls.input, 10) AS selector,
    txn_hash,
    txn_block_number,
    txn_index,
    min(calls.error) AS error,
    first(calls.input ORDER BY calls.error NULLS LAST, calls.input) AS input,
    count(calls.error) = 0 AS success,
    count(calls.error) < count(*) AS any_success,
    count(DISTINCT calls.input) AS distinct_inputs
FROM (
    SELECT to_address, transaction_hash, block_number, transaction_index, error, input FROM chain_traces
    UNION ALL
    SELECT to_address, hash, block_number, transaction_index, NULL, input FROM chain_transactions
) AS calls (contract_address, txn_hash, txn_block_number, txn_index, error, input)
WHERE contract_address IS NOT NULL AND regexp_matches(calls.input, '^0x[0-9a-f]{8}')
GROUP BY contract_address, selector, txn_hash, txn_block_number, txn_index
