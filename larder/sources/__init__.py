"""Data sources: the restaurant chain's CSV exports, the landing area and Parquet extracts."""
