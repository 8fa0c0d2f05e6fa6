"""Column expressions for payout rules, timezone-naive timestamps, feed value parsing and checked casts."""
