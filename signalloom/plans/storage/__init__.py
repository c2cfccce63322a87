"""Per-run storage for merged tables and late-arriving readings."""
