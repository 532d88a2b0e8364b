-- DuckDB: the distinct registry pairs whose contract has at least five logs.
SELECT pair.contract_address, sha256(pair.abi) AS abi_id, activity.log_count
FROM (SELECT DISTINCT contract_address, abi FROM deployed_contract_metadata) AS pair
JOIN (SELECT address, count(*) AS log_count FROM chain_logs GROUP BY address) AS activity
    ON activity.address = pair.contract_address
WHERE activity.log_count >= 5
