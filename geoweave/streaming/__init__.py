"""Structured Streaming jobs: weather readings and hotel CSV files as they land."""
