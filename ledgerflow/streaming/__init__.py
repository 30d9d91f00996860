"""Structured Streaming jobs: settlement, summaries, validation, alerts and matching."""
