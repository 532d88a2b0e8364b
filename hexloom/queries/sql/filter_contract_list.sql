-- DuckDB: the distinct registry pairs of the requested contracts.
SELECT DISTINCT contract_address, sha256(abi) AS abi_id
FROM deployed_contract_metadata
WHERE contract_address IN (SELECT contract_address FROM requested_contracts WHERE contract_address <> '')
