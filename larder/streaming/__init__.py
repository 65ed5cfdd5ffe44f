"""Streaming table updates that accept arbitrarily late data and never double-count on restart."""
