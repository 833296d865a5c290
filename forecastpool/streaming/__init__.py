"""Structured Streaming jobs: incremental loan history and scoring of arriving forecasts."""
