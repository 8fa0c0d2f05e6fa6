"""Load plans (source pages to staging, staging to star schema, star schema to ledger) and table maintenance."""
