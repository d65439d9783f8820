"""Structured Streaming jobs: landed CSV lines parsed and merged as fetches arrive."""
