"""Data quality checks and repairs for Silver, the star schema and the data marts."""
