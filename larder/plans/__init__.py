"""Cross-layer jobs: the full rebuild and incremental updates that process only changed data."""
