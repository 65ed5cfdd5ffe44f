"""Larder: a bronze, silver and gold warehouse for a restaurant chain, built on PySpark."""

__version__ = "0.1.0"
