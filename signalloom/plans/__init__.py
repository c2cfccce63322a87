"""Jobs that process the archive, grouped by topic.

In each topic, ``queries`` contains the preconfigured jobs, all called as ``job(spark, archive_dir)``. Its
sibling modules provide the same logic, parameterized by signals, time windows and paths.
"""
