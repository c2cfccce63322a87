"""Streaming aggregations of scalar signals: bin means, latest values and logging sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, pmod, struct, when

from signalloom.functions.instants import Duration, bin_centre, duration_ns, floor_div
from signalloom.functions.readings import (
    INGESTION_TIME_EXPR,
    SIGNAL_KEYS,
    finite_or_null,
)
from signalloom.operators.skew import KEY_HASH_COLUMN, aggregate_by, key_hash
from signalloom.sources.archive import SCHEMAS, usable
from signalloom.streaming.live import LiveTable, append, epoch_day, upsert

_SIGNAL_SCHEMA = "system_name STRING, variable_name STRING"


class BinMeans(LiveTable):
    """Each signal's mean per time bin. Batches append partial sums and counts, so late rows are fully included."""

    def __init__(self, spark: SparkSession, path: str, width: Duration):
        super().__init__(spark, path)
        self.width_ns = duration_ns(width)
        self.result = self.table(
            "bins",
            f"day BIGINT, {_SIGNAL_SCHEMA}, ts_ns BIGINT, total DOUBLE, n_readings BIGINT",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        binned_df = usable(stream).withColumn(
            "ts_ns", bin_centre(col("ts_ns"), self.width_ns)
        )
        initial_count = lit(1).cast("long").alias("n_readings")
        return binned_df.select(
            epoch_day("ts_ns"),
            *SIGNAL_KEYS,
            "ts_ns",
            col("reading").alias("total"),
            initial_count,
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        append(self.result, batch, self._merged, batch_id)

    def read(self) -> DataFrame:
        mean = col("total") / col("n_readings")
        return self._merged(self.result.read()).select(
            *SIGNAL_KEYS, "ts_ns", mean.alias("reading"), "n_readings"
        )

    @staticmethod
    def _merged(partial_aggregates: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("total", "n_readings")]
        return partial_aggregates.groupBy("day", *SIGNAL_KEYS, "ts_ns").agg(*sums)


class LastValues(LiveTable):
    """Each signal's latest finite reading. ``n_buckets`` must not change after the table is created."""

    def __init__(self, spark: SparkSession, path: str, n_buckets: int = 16):
        super().__init__(spark, path)
        self.buckets = n_buckets
        self.result = self.table(
            "latest", f"bucket BIGINT, {SCHEMAS['signals_scalar']}", ["bucket"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return usable(stream).withColumn(
            "bucket", pmod(key_hash(SIGNAL_KEYS), lit(self.buckets))
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        upsert(self.result, batch, self._merged, batch_id)

    def read(self) -> DataFrame:
        return self.result.read().select(*SIGNAL_KEYS, "ts_ns", "reading", "logged_at")

    @staticmethod
    def _merged(df: DataFrame) -> DataFrame:
        latest_row = F.max(
            struct("ts_ns", expr(f"-{INGESTION_TIME_EXPR}"), "reading", "logged_at")
        )
        latest_df = aggregate_by(df, ["bucket", *SIGNAL_KEYS], row=latest_row)
        return latest_df.select(
            "bucket", *SIGNAL_KEYS, "row.ts_ns", "row.reading", "row.logged_at"
        )


class LoggingSessions(LiveTable):
    """Session windows per signal, in which consecutive rows are at most ``gap`` apart.

    Rows in the same time bin of width ``gap`` always share a session. They are pre-aggregated per bin,
    so the window function that merges sessions sees one row per bin, regardless of the signal's rate.
    Each batch appends its own sessions, partitioned by end day. Sessions within ``gap`` are merged on read.
    """

    def __init__(self, spark: SparkSession, path: str, gap: Duration):
        super().__init__(spark, path)
        self.gap_ns = duration_ns(gap)
        stats_schema = (
            "first_ns BIGINT, last_ns BIGINT, n_rows BIGINT, n_missing BIGINT"
        )
        self.result = self.table(
            "sessions", f"day BIGINT, {_SIGNAL_SCHEMA}, {stats_schema}"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            *SIGNAL_KEYS,
            "ts_ns",
            finite_or_null(col("reading")).isNull().alias("is_missing"),
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        bin_stats = batch.groupBy(
            *SIGNAL_KEYS, floor_div(col("ts_ns"), self.gap_ns).alias("cell")
        ).agg(
            F.min("ts_ns").alias("first_ns"),
            F.max("ts_ns").alias("last_ns"),
            count("*").alias("n_rows"),
            count_if("is_missing").alias("n_missing"),
        )
        append(self.result, bin_stats.drop("cell"), self._joined, batch_id)

    def read(self) -> DataFrame:
        return self._joined(self.result.read()).drop("day")

    def _joined(self, partial_sessions: DataFrame) -> DataFrame:
        signal_window = Window.partitionBy(KEY_HASH_COLUMN, *SIGNAL_KEYS).orderBy(
            "first_ns"
        )
        previous_end_ns = F.max("last_ns").over(
            signal_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_start_ns = when(
            col("first_ns") - previous_end_ns <= self.gap_ns, None
        ).otherwise(col("first_ns"))
        sessions = (
            partial_sessions.withColumn(KEY_HASH_COLUMN, key_hash(SIGNAL_KEYS))
            .withColumn("opening_ns", session_start_ns)
            .withColumn("first_ns", F.max("opening_ns").over(signal_window))
            .groupBy(KEY_HASH_COLUMN, *SIGNAL_KEYS, "first_ns")
            .agg(
                F.max("last_ns").alias("last_ns"),
                *(F.sum(name).alias(name) for name in ("n_rows", "n_missing")),
            )
        )
        return sessions.drop(KEY_HASH_COLUMN).select("*", epoch_day("last_ns"))
