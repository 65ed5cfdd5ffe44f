"""Storage layer: Parquet directories, their catalog entries and shared scratch space."""
