SELECT DISTINCT contract_address, abi
FROM deployed_contract_metadata
