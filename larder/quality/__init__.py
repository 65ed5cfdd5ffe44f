"""Data quality checks for issues that cleaning hides: key violations, orphans and mismatches."""
