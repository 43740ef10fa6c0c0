"""Readers and writers for raw extracts, CSV files, the warehouse and incremental tables."""
