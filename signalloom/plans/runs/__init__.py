"""Runs (numbered operating periods), their modes, and signal aggregations per run or mode."""
