-- DuckDB: each distinct log with its status, size and number of copies.
SELECT
    block_number,
    log_index,
    address,
    transaction_hash,
    CASE
        WHEN topics <> '' AND NOT regexp_full_match(topics, '0x[0-9a-f]{64}(,0x[0-9a-f]{64}){0,3}') THEN 'bad_topics'
        WHEN data IS NULL OR NOT regexp_full_match(data, '0x([0-9a-f]{2})*') THEN 'bad_data'
        ELSE 'clean'
    END AS status,
    CASE WHEN status = 'clean' THEN len(regexp_extract_all(coalesce(topics, ''), '0x')) END AS topic_count,
    CASE WHEN status = 'clean' THEN (length(data) - 2) // 2 END AS data_bytes,
    copies
FROM (SELECT *, count(*) AS copies FROM chain_logs GROUP BY ALL)
