"""Starloom: a retail star-schema warehouse built from raw departmental feeds with PySpark."""

__version__ = "0.1.0"
