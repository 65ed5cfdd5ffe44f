"""The silver layer: one current row per business key, and facts with derived measures."""
