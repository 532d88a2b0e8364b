-- DuckDB: the transactions whose logs, traces and own row disagree.
WITH totals AS (
    SELECT
        txn_hash,
        count(*) FILTER (source = 'transaction') AS own_rows,
        count(*) FILTER (source = 'trace') AS trace_rows,
        count(*) FILTER (source = 'log') AS log_rows,
        count(DISTINCT block_number) AS blocks,
        min(block_number) AS first_block
    FROM (
        SELECT hash AS txn_hash, block_number, 'transaction' AS source FROM chain_transactions
        UNION ALL
        SELECT transaction_hash, block_number, 'trace' FROM chain_traces WHERE transaction_hash IS NOT NULL
        UNION ALL
        SELECT transaction_hash, block_number, 'log' FROM chain_logs
    )
    GROUP BY txn_hash
),
traced AS (
    SELECT own.hash
    FROM chain_transactions AS own
    SEMI JOIN chain_traces AS trace
        ON trace.transaction_hash = own.hash
        AND trace.to_address IS NOT DISTINCT FROM own.to_address
        AND trace.input IS NOT DISTINCT FROM own.input
)
SELECT txn_hash, problem, log_rows, trace_rows, first_block
FROM (
    SELECT *, 'no_transaction' AS problem FROM totals WHERE own_rows = 0
    UNION ALL
    SELECT *, 'no_trace' FROM totals WHERE trace_rows = 0
    UNION ALL
    SELECT *, 'several_blocks' FROM totals WHERE blocks > 1
    UNION ALL
    SELECT *, 'no_matching_trace' FROM totals
    WHERE own_rows > 0 AND trace_rows > 0 AND txn_hash NOT IN (SELECT hash FROM traced)
)
