"""Reading store partitioned by run, loaded incrementally from batches with new, late and duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from signalloom.functions.instants import Instant, TimeWindow, to_ns, utc_timestamp
from signalloom.functions.readings import SAMPLE_KEYS
from signalloom.operators.dedup import keep_first
from signalloom.operators.intervals import IntervalIndex
from signalloom.session import create_small_df
from signalloom.sources.archive import SCHEMAS, union_by_name
from signalloom.sources.table import PartitionedTable

RECORD_KEYS = ["run_no", *SAMPLE_KEYS]


class ReadingStore:
    """Append-only table at ``path``, partitioned by run, with one scalar reading per run, signal and timestamp."""

    def __init__(self, spark: SparkSession, path: str, runs: DataFrame):
        schema = f"run_no BIGINT, {SCHEMAS['signals_scalar']}"
        self.table = PartitionedTable(spark, path, ["run_no"], schema)
        self._runs = IntervalIndex.of(runs)

    def merge(self, readings: DataFrame) -> DataFrame:
        """Insert the earliest-logged reading for each new key and return merge metrics per run.

        Reads only the partitions affected by the batch and writes only new rows, in a single commit.
        The merge is therefore idempotent: replaying a batch, e.g. after a failure, inserts no duplicates.
        The metrics are the ``offered`` and ``inserted`` row counts and the run's updated row count and reading sum.
        """
        incoming_df = self._runs.holding(readings).select(
            *RECORD_KEYS, "reading", "logged_at"
        )
        run_stats = (
            incoming_df.groupBy("run_no")
            .agg(count("*"), F.min("ts_ns"), F.max("ts_ns"))
            .collect()
        )
        run_nos, counts, min_timestamps, max_timestamps = (
            zip(*run_stats) if run_stats else ((), (), (), ())
        )

        self.table.settle()
        before_df = self.table.read(run_nos)
        if run_nos:
            existing_df = before_df.where(
                TimeWindow(min(min_timestamps), max(max_timestamps)).holds()
            )
            self.table.write(
                keep_first(incoming_df, RECORD_KEYS).join(
                    existing_df, RECORD_KEYS, "left_anti"
                )
            )
        input_counts_df = create_small_df(
            readings.sparkSession, zip(run_nos, counts), "run_no BIGINT, offered BIGINT"
        )
        return _compute_merge_metrics(
            input_counts_df, before_df, self.table.read(run_nos)
        )


def split_by_arrival_time(df: DataFrame, cutoffs: Sequence[Instant]) -> list[DataFrame]:
    """Split rows by ``logged_at`` at the given cutoffs. A row exactly on a cutoff goes to the later split."""
    at_or_after = [
        col("logged_at") >= utc_timestamp(lit(to_ns(cutoff))) for cutoff in cutoffs
    ]
    return [
        df.where(lower & ~upper)
        for lower, upper in pairwise([lit(True), *at_or_after, lit(False)])
    ]


def _compute_merge_metrics(
    input_counts_df: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    dfs = [
        input_counts_df,
        before_df.select("run_no", lit(True).alias("was_stored")),
        after_df.select("run_no", "reading"),
    ]
    return (
        union_by_name(dfs)
        .groupBy("run_no")
        .agg(
            F.sum("offered").alias("offered"),
            (count("reading") - count("was_stored")).alias("inserted"),
            count("reading").alias("stored_rows"),
            F.sum("reading").alias("reading_sum"),
        )
    )
