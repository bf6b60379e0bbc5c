"""Readers with declared raw schemas, and Parquet / CSV sinks."""
