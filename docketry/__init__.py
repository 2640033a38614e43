"""Eviction court records on Spark: from fetched pages to a published case table and its statistics."""

__version__ = "0.1.0"
