-- DuckDB: the logs of registered contracts, each with its contract's number of ABIs.
SELECT contract_address, abi_count, block_number, log_index
FROM chain_logs
JOIN (
    SELECT contract_address, count(*) AS abi_count
    FROM (SELECT DISTINCT contract_address, abi FROM deployed_contract_metadata)
    GROUP BY contract_address
) ON contract_address = address
