SELECT address AS contract_address, block_number AS evt_block_number, transaction_hash AS evt_tx_hash,
       log_index AS evt_index
FROM chain_logs
