SELECT DISTINCT contract_address, abi
FROM deployed_contract_metadata
WHERE contract_address IN (SELECT address FROM chain_logs GROUP BY address HAVING count(*) >= 5)
