"""Structured Streaming jobs: keeping match_series current as match records land."""
