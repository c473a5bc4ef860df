"""Structured Streaming jobs: incremental reads of stored tables and the pushed feed."""
