"""Storage layer: the warehouse's Parquet folders and scratch space on shared storage."""
