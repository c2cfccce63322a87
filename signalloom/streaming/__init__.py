"""Streaming jobs that incrementally update tables from out-of-order and arbitrarily late data.

A watermark would drop late rows, and without one Spark's state store grows without bound. These jobs
keep their state in the output tables instead. Each micro-batch appends only new rows and
corrections, and commits them with its batch ID, so replaying a batch after a failure is idempotent.
Appends are merged on read, and a partition is compacted once enough of them accumulate.
"""
