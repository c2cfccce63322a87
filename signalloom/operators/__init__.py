"""Generic DataFrame transformations, independent of specific signals, dates or paths."""
