"""Reports on the star schema. Each takes a directory of plain Parquet tables, or the target of a load.

Joins use no broadcast hints, because every dimension except the date dimension grows with the data.
Spark broadcasts a side automatically if it is small enough, and otherwise splits skewed partitions.
Where possible, facts are pre-aggregated to one row per join key.
"""
