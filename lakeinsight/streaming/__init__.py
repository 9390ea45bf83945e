"""Structured Streaming jobs: incremental loads that survive restarts."""
