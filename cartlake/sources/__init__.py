"""Readers and writers for CSV deliveries, the Parquet lake, the warehouse and scratch space."""
