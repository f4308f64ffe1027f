"""Starloom: load flat sale records into a star schema with Spark, validate it, and report on it."""

__version__ = "0.1.0"
