"""Models trained on chain data to infer information not yet available from ABIs or traces."""
