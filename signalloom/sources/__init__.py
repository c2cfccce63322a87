"""Data sources and sinks: the signal archive and job output tables."""
