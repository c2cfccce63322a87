"""Data quality checks for the archive: validation, duplicates, gaps, baselines and cross-checks."""
