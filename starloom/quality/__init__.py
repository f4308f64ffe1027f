"""Data quality checks for invalid, missing, duplicate or order-dependent data in the star schema and its feeds."""
