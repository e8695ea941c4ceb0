"""Storage: the Parquet warehouse, landing zone, delimited files and scratch space."""
