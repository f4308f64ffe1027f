"""Ingestion steps upstream of the star schema: land and publish CSV files, decode messages, and cast fields."""
