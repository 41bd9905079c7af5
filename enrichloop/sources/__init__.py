"""Readers of the raw inputs: Parquet tables, the binary record log, JSON lines."""
