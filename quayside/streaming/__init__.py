"""Structured Streaming jobs: incremental totals, balances, alerts and upserts."""
