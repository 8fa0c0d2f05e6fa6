"""Data quality: feed audits, staging checks and cross-layer reconciliation."""
