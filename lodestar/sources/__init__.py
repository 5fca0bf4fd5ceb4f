"""Readers and writers: Parquet table folders, landed CSV feeds and warehouse sinks."""
