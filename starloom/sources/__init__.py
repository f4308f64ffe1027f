"""Data sources: CSV files, JSON message topics, and stored tables."""
