"""Readers and writers for Parquet, the versioned warehouse, relational databases and JSON."""
