"""Varve: a four-layer sales lakehouse built on PySpark and plain Parquet."""

__version__ = "0.1.0"
