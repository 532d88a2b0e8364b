-- DuckDB: the first twenty active pairs, by address and ABI text.
SELECT
    row_number() OVER (ORDER BY pair.contract_address, pair.abi NULLS FIRST) AS row_position,
    pair.contract_address,
    sha256(pair.abi) AS abi_id,
    activity.log_count
FROM (SELECT DISTINCT contract_address, abi FROM deployed_contract_metadata) AS pair
JOIN (SELECT address, count(*) AS log_count FROM chain_logs GROUP BY address) AS activity
    ON activity.address = pair.contract_address
WHERE activity.log_count >= 5
QUALIFY row_position <= 20
