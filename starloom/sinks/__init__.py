"""Sinks for Parquet table folders and relational databases, both with atomic commits."""
