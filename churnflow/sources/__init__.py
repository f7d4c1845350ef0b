"""Readers and writers: table folders, CSV/Parquet files, layers, topics, logs."""
