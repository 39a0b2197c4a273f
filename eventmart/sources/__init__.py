"""Readers and writers for CSV files, the Parquet warehouse, databases and scratch space."""
