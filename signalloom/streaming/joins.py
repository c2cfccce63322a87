"""Live tables that join two signals, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, struct, when

from signalloom.functions.instants import Duration, duration_ns
from signalloom.functions.readings import DEVICE_KEYS, newest
from signalloom.operators.dedup import keep_first
from signalloom.operators.intervals import join_nearby
from signalloom.operators.reshape import with_device
from signalloom.operators.skew import aggregate_by, join_lookup
from signalloom.operators.states import forward_fill_states
from signalloom.sources.archive import SCHEMAS, Signal, union_by_name, usable
from signalloom.streaming.live import (
    LiveTable,
    append,
    cached,
    epoch_day,
    collect_distinct_days,
    read_merged,
    read_overlapping_range,
)

_DEVICE_TIMESTAMP_KEYS = [*DEVICE_KEYS, "ts_ns"]
_DEVICE_ROW_SCHEMA = (
    "day BIGINT, system_name STRING, device STRING, ts_ns BIGINT, logged_at TIMESTAMP"
)
# Field order matters: min() picks the sample that was logged first.
_SAMPLE_TYPE = "STRUCT<logged_at: TIMESTAMP, reading: DOUBLE>"
# Field order matters: max() picks the latest status, breaking ties by earliest logged_at.
_STATE_TYPE = "STRUCT<status_ns: BIGINT, earliness: BIGINT, status: STRING>"


class NearbyPairs(LiveTable):
    """Range join of the samples of scalar signals ``a`` and ``b`` that are at most ``tolerance`` apart.

    Each micro-batch appends the pairs that include at least one of its rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, a: Signal, b: Signal, tolerance: Duration
    ):
        super().__init__(spark, path)
        self.a = a
        self.b = b
        self.reach_ns = duration_ns(tolerance)
        self.log = self.table(
            "log", f"day BIGINT, {SCHEMAS['signals_scalar']}, batch_id BIGINT"
        )
        self.result = self.table(
            "pairs",
            f"day BIGINT, a_ns BIGINT, b_ns BIGINT, a {_SAMPLE_TYPE}, b {_SAMPLE_TYPE}",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            usable(stream)
            .where(self.a.selects() | self.b.selects())
            .select("*", epoch_day("ts_ns"))
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            keep_first(batch).withColumn("batch_id", lit(batch_id).cast("long"))
        ) as new_df:
            append(self.log, new_df, None, batch_id)
            nearby_df = read_overlapping_range(self.log, new_df, self.reach_ns)
            previous_df = nearby_df.where(col("batch_id") < batch_id)
            append(
                self.result,
                self._pairs(new_df, nearby_df).union(self._pairs(previous_df, new_df)),
                self._merged,
                batch_id,
            )

    def read(self) -> DataFrame:
        return self._merged(self.result.read()).selectExpr(
            "a_ns", "b_ns", "a.reading AS a", "b.reading AS b"
        )

    def _pairs(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        sample = struct("logged_at", "reading")
        a_samples = left_df.where(self.a.selects()).select(
            "day", "ts_ns", sample.alias("a")
        )
        b_samples = right_df.where(self.b.selects()).select(
            col("ts_ns").alias("b_ns"), sample.alias("b")
        )
        return join_nearby(
            a_samples, b_samples, "b_ns", self.reach_ns
        ).withColumnRenamed("ts_ns", "a_ns")

    @staticmethod
    def _merged(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a_ns", "b_ns", "day").agg(
            F.min("a").alias("a"), F.min("b").alias("b")
        )


class MeasurementsWithStatus(LiveTable):
    """As-of join that enriches each measurement with its device's status at that timestamp.

    Each input row sets either ``measured`` or ``status``. A micro-batch appends its measurements, plus new versions
    of stored measurements whose status it changes. Enrichment reads all statuses for the measurements' days. For
    earlier days it reads only ``closing``, which holds each device's last status of the day.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.statuses = self.table("statuses", f"{_DEVICE_ROW_SCHEMA}, status STRING")
        self.closing = self.table("closing", f"{_DEVICE_ROW_SCHEMA}, status STRING")
        self.result = self.table(
            "enriched", f"{_DEVICE_ROW_SCHEMA}, measured DOUBLE, state {_STATE_TYPE}"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_device(stream).select(
            epoch_day("ts_ns"),
            *_DEVICE_TIMESTAMP_KEYS,
            "logged_at",
            "measured",
            "status",
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            statuses = batch.where(col("status").isNotNull()).drop("measured")
            append(self.closing, statuses, _get_latest_status_per_day, batch_id)
            incoming_df = batch.withColumn(
                "is_new", when(col("measured").isNotNull(), True)
            )
            with cached(self._reached_by(statuses)) as affected_df:
                append(
                    self.result,
                    self._stamped(union_by_name([incoming_df, affected_df])),
                    self._merged,
                    batch_id,
                    is_merged=True,
                )
            # Write statuses last so that enrichment doesn't re-read the ones it already has from the batch.
            append(
                self.statuses,
                statuses,
                lambda df: keep_first(df, _DEVICE_TIMESTAMP_KEYS),
                batch_id,
            )

    def read(self) -> DataFrame:
        merged_df = read_merged(self.result, self._merged)
        return merged_df.select(
            *_DEVICE_TIMESTAMP_KEYS, "measured", "state.status", "state.status_ns"
        )

    def _reached_by(self, new_statuses: DataFrame) -> DataFrame:
        """Return the stored measurements whose status may be superseded by one of the new statuses."""
        stored_days = self.result.partitions()
        first_day = new_statuses.agg(F.min("day")).first()[0] if stored_days else None
        if first_day is None:
            return self.result.read(())
        status_ranges = new_statuses.groupBy(*DEVICE_KEYS).agg(
            F.min("ts_ns").alias("first_ns"), F.max("ts_ns").alias("last_ns")
        )
        stored_df = join_lookup(
            self.result.read(day for day in stored_days if day >= first_day),
            status_ranges,
            DEVICE_KEYS,
        )
        affected_df = stored_df.where(
            "ts_ns >= first_ns AND (state IS NULL OR state.status_ns <= last_ns)"
        )
        return self._merged(affected_df)

    def _stamped(self, df: DataFrame) -> DataFrame:
        """Deduplicate the measurements in ``df`` and attach their as-of status from ``df`` or the status tables.

        Stored measurements that are unchanged are omitted.
        """
        is_measurement = col("measured").isNotNull()
        is_status = col("status").isNotNull()
        days = collect_distinct_days(df.where(is_measurement))
        lookback_days = [
            day for day in self.closing.partitions() - days if days and day < max(days)
        ]
        combined_df = union_by_name(
            [
                df.where(col("day").isin(days)),
                self.statuses.read(days),
                self.closing.read(lookback_days),
            ]
        )
        state = expr(
            "struct(ts_ns AS status_ns, -unix_micros(logged_at) AS earliness, status)"
        )
        measurement = struct(
            "measured", "logged_at", col("state").alias("stored_state")
        )
        events = combined_df.withColumns(
            {
                "measurement": when(is_measurement, measurement),
                "state": when(is_status, state),
            }
        )
        filled_df = forward_fill_states(
            events, ["state"], ["measurement", "is_new"], DEVICE_KEYS
        ).table()
        changed_df = filled_df.where(
            "measurement IS NOT NULL AND (is_new OR NOT state <=> measurement.stored_state)"
        )
        return changed_df.select(
            epoch_day("ts_ns"), *_DEVICE_TIMESTAMP_KEYS, "measurement.*", "state"
        ).drop("stored_state")

    @staticmethod
    def _merged(versions: DataFrame) -> DataFrame:
        return versions.groupBy(*reversed(_DEVICE_TIMESTAMP_KEYS), "day").agg(
            F.min("logged_at").alias("logged_at"),
            min_by("measured", "logged_at").alias("measured"),
            F.max("state").alias("state"),
        )


def _get_latest_status_per_day(statuses: DataFrame) -> DataFrame:
    latest_df = aggregate_by(
        statuses, ["day", *DEVICE_KEYS], last=newest(struct("logged_at", "status"))
    )
    return latest_df.select("day", *DEVICE_KEYS, "last.ts_ns", "last.value.*")
