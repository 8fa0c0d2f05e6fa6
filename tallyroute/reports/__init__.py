"""Reports and exports built on the star schema and the ledger."""
