"""Readers and writers: file stores, raw CSV, Parquet, source databases and stored tables."""
