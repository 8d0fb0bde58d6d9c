"""Readers and writers: the typed CSV hotel feed and partitioned Parquet."""
