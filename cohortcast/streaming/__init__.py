"""Structured Streaming jobs over directories of incoming Parquet files."""
