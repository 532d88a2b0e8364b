-- DuckDB: transactions and traces, counted by origin, block and status.
SELECT
    origin,
    block_number,
    CASE
        WHEN transaction_hash IS NULL THEN 'no_transaction'
        WHEN to_address IS NULL THEN 'creation'
        WHEN input IS NULL OR NOT regexp_full_match(input, '0x([0-9a-f]{2})*') THEN 'bad_input'
        WHEN length(input) < 10 THEN 'no_selector'
        ELSE 'call'
    END AS status,
    count(*) AS row_count,
    count(error) AS failed_rows,
    count(DISTINCT to_address) AS target_count
FROM (
    SELECT 'trace' AS origin, transaction_hash, block_number, to_address, input, error FROM chain_traces
    UNION ALL
    SELECT 'transaction', hash, block_number, to_address, input, NULL FROM chain_transactions
)
GROUP BY origin, block_number, status
