"""Archive metadata: the signal catalog and saved signal groups."""
