"""Data lake ingestion, item fact tables and analytics for e-commerce exports, built on PySpark."""

__version__ = "0.1.0"
