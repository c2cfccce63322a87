"""Range joins between timestamps and intervals, implemented as equi-joins.

A plain range condition makes Spark compare every row with every interval. Instead, time is bucketed into
cells, each interval is exploded to the cells it overlaps, and the exact range predicate is applied after
joining on the cell. Intervals have ``start_ns`` and ``end_ns`` and may overlap; a null end is unbounded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    last,
    lead,
    least,
    lit,
    log2,
    nullif,
    row_number,
    sequence,
    struct,
)

from signalloom.functions.instants import (
    MIN_TS_NS,
    MAX_TS_NS,
    Duration,
    TimeWindow,
    duration_ns,
    floor_div,
)
from signalloom.functions.names import any_of, named
from signalloom.operators.series import Series, next_value_scan, cumulative_scan
from signalloom.operators.skew import (
    estimate_column_bytes,
    fits_broadcast,
    join_lookup,
    with_range_index,
)
from signalloom.session import (
    get_broadcast_threshold,
    checkpoint_table,
    create_single_row_df,
)
from signalloom.sources.archive import union_by_name

MAX_CELLS = 1_024
CHANGES_PER_CELL = 8
LEVEL_BITS = 5
MAX_CELLS_PER_WINDOW = 8
MAX_SPANS = 32


@dataclass(frozen=True)
class IntervalStats:
    """Row count, upper bound on row size, and time distribution of an interval table.

    ``cuts`` are cell boundaries chosen so that roughly the same number of intervals start in each cell.
    ``covered_ns`` is the sum of the interval lengths.
    """

    n_rows: int
    row_bytes: int
    extent: TimeWindow
    cuts: Sequence[int]
    covered_ns: float = 0.0

    @classmethod
    def of(cls, df: DataFrame, first_col: str, last_col: str) -> IntervalStats:
        """Compute statistics for intervals that run from ``first_col`` to ``last_col``."""
        percentiles = ", ".join(f"{cell / MAX_CELLS}D" for cell in range(MAX_CELLS))
        quantiles = expr(f"percentile_approx({first_col}, array({percentiles}))")
        total_length = F.sum(col(last_col).cast("double") - col(first_col))
        n_rows, first_ns, last_ns, covered_ns, start_quantiles, *column_bytes = df.agg(
            count("*"),
            F.min(first_col),
            F.max(last_col),
            total_length,
            quantiles,
            *map(F.max, estimate_column_bytes(df)),
        ).first()
        if n_rows == 0:
            return cls(0, 0, TimeWindow(0, -1), ())
        # More cells mean fewer join candidates per timestamp, but more copies of each long interval.
        n_cells = min(4 * math.isqrt(n_rows), MAX_CELLS)
        cuts = start_quantiles[:: MAX_CELLS // n_cells]
        return cls(
            n_rows,
            sum(column_bytes) + 24,
            TimeWindow(first_ns, last_ns),
            sorted(set(cuts)),
            covered_ns,
        )

    def spans(self, df: DataFrame, first_col: str, last_col: str) -> list[TimeWindow]:
        """Return a few windows covering the profiled intervals: the full extent, unless it is mostly gaps."""
        length_ns = self.extent.last_ns - self.extent.first_ns
        if self.n_rows < 2 or 2 * self.covered_ns >= length_ns:
            return [self.extent]
        bounds = df.groupBy(floor_div(col(first_col), length_ns // MAX_SPANS + 1)).agg(
            F.min(first_col), F.max(last_col)
        )
        spans: list[TimeWindow] = []
        for _, first_ns, last_ns in sorted(bounds.collect()):
            if spans and first_ns <= spans[-1].last_ns + 1:
                spans[-1] = TimeWindow(
                    spans[-1].first_ns, max(spans[-1].last_ns, last_ns)
                )
            else:
                spans.append(TimeWindow(first_ns, last_ns))
        return spans


@dataclass(frozen=True)
class IntervalIndex:
    """A range-join index over intervals that apply to all signals, such as runs or modes.

    Cell boundaries follow the interval starts, which limits the fan-out of very long or open-ended intervals.
    A few ``spans`` cover all intervals and are pushed down to the other side's scan as a literal filter.
    """

    listed: DataFrame
    cuts: Sequence[int]
    spans: Sequence[TimeWindow]
    is_small: bool

    @classmethod
    def of(cls, intervals: DataFrame, *, end_included: bool = False) -> IntervalIndex:
        """Build an index over intervals, which are end-exclusive by default. Reads the input several times."""
        last_ts = coalesce(col("end_ns") - int(not end_included), lit(MAX_TS_NS))
        bounded = intervals.withColumns(
            {"_first_ns": col("start_ns"), "_last_ns": last_ts}
        )
        bounded = bounded.where("_first_ns <= _last_ns")
        stats = IntervalStats.of(bounded, "_first_ns", "_last_ns")
        exploded = _explode_to_cells(bounded, stats.cuts)
        max_bytes = stats.n_rows * (len(stats.cuts) + 1) * stats.row_bytes
        is_small = max_bytes <= get_broadcast_threshold(
            intervals.sparkSession
        ) or fits_broadcast(exploded)
        return cls(
            exploded,
            stats.cuts,
            stats.spans(bounded, "_first_ns", "_last_ns"),
            is_small,
        )

    @classmethod
    def between_changes(cls, changes: DataFrame) -> IntervalIndex | None:
        """Index the intervals from each row's ``ts_ns`` to the next row's, forward-filling the other columns.

        Returns None unless they are small enough to broadcast, and therefore to build in one task. They don't
        overlap, so the cells can be fine enough that each timestamp has only a few candidates at any table size.
        """
        stats = IntervalStats.of(changes, "ts_ns", "ts_ns")
        n_exploded = stats.n_rows + max(
            len(stats.cuts), stats.n_rows // CHANGES_PER_CELL
        )
        if n_exploded * stats.row_bytes > get_broadcast_threshold(changes.sparkSession):
            return None
        by_time = Window.orderBy("ts_ns")
        bounded = changes.coalesce(1).select(
            *(
                last(named(name), True).over(by_time).alias(name)
                for name in changes.drop("ts_ns").columns
            ),
            col("ts_ns").alias("_first_ns"),
            coalesce(lead("ts_ns").over(by_time) - 1, lit(MAX_TS_NS)).alias("_last_ns"),
        )
        cuts = stats.cuts
        if len(cuts) < stats.n_rows // CHANGES_PER_CELL:
            numbered = changes.coalesce(1).select(
                "ts_ns", row_number().over(by_time).alias("number")
            )
            cuts = (
                numbered.where(col("number") % CHANGES_PER_CELL == 0)
                .toArrow()["ts_ns"]
                .to_pylist()
            )
        return cls(
            _explode_to_cells(bounded, cuts),
            cuts,
            [TimeWindow(stats.extent.first_ns, MAX_TS_NS)],
            True,
        )

    @property
    def extent(self) -> TimeWindow:
        """The time window from the earliest start to the latest end."""
        return TimeWindow(self.spans[0].first_ns, self.spans[-1].last_ns)

    def may_hold(self, ts_col: str = "ts_ns") -> Column:
        """Return a pushdown predicate that matches every timestamp in an interval, with possible false positives."""
        return any_of(span.holds(ts_col) for span in self.spans)

    def holding(self, df: DataFrame, ts_col: str = "ts_ns") -> DataFrame:
        """Join each row to every interval that contains its timestamp."""
        bucketed = with_range_index(
            df.where(self.may_hold(ts_col)), self.cuts, _cell=col(ts_col)
        )
        return self._meet(
            bucketed, col(ts_col).between(col("_first_ns"), col("_last_ns"))
        )

    def overlapping(self, spans: DataFrame, start_col: str, end_col: str) -> DataFrame:
        """Join each span to every interval it overlaps, returning one row per pair.

        A span runs from ``start_col`` (inclusive) to ``end_col`` (exclusive); a null end is unbounded.
        """
        first_ts = col(start_col)
        last_ts = coalesce(col(end_col) - 1, lit(MAX_TS_NS))
        in_range = spans.where(
            (first_ts <= last_ts)
            & (first_ts <= self.extent.last_ns)
            & (last_ts >= self.extent.first_ns)
        )
        bounded = with_range_index(
            in_range, self.cuts, _from_cell=first_ts, _to_cell=last_ts
        )
        bucketed = bounded.withColumn(
            "_cell", explode(sequence("_from_cell", "_to_cell"))
        )
        is_first_shared_cell = col("_cell") == greatest("_from_cell", "_first_cell")
        overlaps = (first_ts <= col("_last_ns")) & (last_ts >= col("_first_ns"))
        return self._meet(bucketed, is_first_shared_cell & overlaps).drop(
            "_from_cell", "_to_cell"
        )

    def _meet(self, bucketed: DataFrame, condition: Column) -> DataFrame:
        joined = join_lookup(bucketed, self.listed, ["_cell"], small=self.is_small)
        return joined.where(condition).drop(
            "_cell", "_first_cell", "_first_ns", "_last_ns"
        )


def _explode_to_cells(intervals: DataFrame, cuts: Sequence[int]) -> DataFrame:
    """Explode each interval into one row per cell it overlaps."""
    bounded = with_range_index(
        intervals, cuts, _first_cell=col("_first_ns"), _last_cell=col("_last_ns")
    )
    return bounded.withColumn(
        "_cell", explode(sequence("_first_cell", "_last_cell"))
    ).drop("_last_cell")


def join_intervals(
    df: DataFrame, intervals: DataFrame, *, end_included: bool = False
) -> DataFrame:
    """Join each row to every interval that contains its ``ts_ns``."""
    return IntervalIndex.of(intervals, end_included=end_included).holding(df)


def trim_overlaps(intervals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Trim the intervals of each key so that they cover the same time without overlapping."""
    end = coalesce("end_ns", lit(MAX_TS_NS))
    by_start = Series.collapse(
        intervals, keys, {"end_ns": F.max(end)}, order="start_ns"
    )
    with_prior_end = by_start.scan(
        _covered_ns=cumulative_scan("max", "end_ns", inclusive=False)
    ).table()
    trimmed = with_prior_end.withColumn("start_ns", greatest("start_ns", "_covered_ns"))
    return trimmed.where(col("start_ns") < col("end_ns")).select(
        *keys, "start_ns", nullif("end_ns", lit(MAX_TS_NS)).alias("end_ns")
    )


def build_disjoint_timeline(intervals: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Split the full timeline into disjoint segments, each with the labels of its covering interval, if any.

    If several intervals cover a segment, the latest start takes precedence, with ties broken by the greatest labels.
    """
    origin = create_single_row_df(intervals.sparkSession, ts_ns=lit(MIN_TS_NS))
    boundaries = origin.union(
        intervals.select(explode(array("start_ns", "end_ns")))
    ).dropna()
    segments = (
        Series.collapse(boundaries, (), {})
        .scan(until_ns=next_value_scan("ts_ns"))
        .table()
    )
    candidates = intervals.select(
        "start_ns", "end_ns", struct("start_ns", *labels).alias("claim")
    )
    # An unbounded sentinel interval with a null ``claim`` keeps uncovered segments in the inner join.
    joined = join_intervals(
        segments,
        union_by_name([candidates, origin.withColumnRenamed("ts_ns", "start_ns")]),
    )
    resolved = joined.groupBy("ts_ns").agg(
        F.max("until_ns").alias("until_ns"), F.max("claim").alias("claim")
    )
    return resolved.select(
        col("ts_ns").alias("start_ns"),
        col("until_ns").alias("end_ns"),
        *(f"claim.{label}" for label in labels),
    )


def join_nearby(
    df: DataFrame,
    events: DataFrame,
    ts_col: str,
    tolerance: Duration,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join rows to events with the same key whose ``ts_col`` is within ``tolerance`` of ``ts_ns``, inclusive."""
    tolerance_ns = duration_ns(tolerance)
    first_cell = floor_div(col(ts_col) - tolerance_ns, 2 * tolerance_ns)
    exploded = events.withColumn("_cell", explode(array(first_cell, first_cell + 1)))
    bucketed = df.withColumn("_cell", floor_div(col("ts_ns"), 2 * tolerance_ns))
    pairs = join_lookup(bucketed, exploded, ["_cell", *keys])
    return pairs.where(F.abs(col("ts_ns") - col(ts_col)) <= tolerance_ns).drop("_cell")


def join_windows(df: DataFrame, windows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join rows to windows with the same key where ``ts_ns`` is between ``first_ns`` and ``last_ns`` inclusive.

    Windows may last from nanoseconds to years, and a hot key may have many. Cell widths form a
    hierarchy, and each window uses the finest level at which it overlaps only a few cells. A row
    probes only the levels that its key uses around its timestamp.
    """
    first_ts = col("first_ns")
    last_ts = col("last_ns")
    width_bits = log2(
        greatest(
            (last_ts.cast("double") - first_ts) / MAX_CELLS_PER_WINDOW, lit(1024.0)
        )
    )
    shift = least(ceil(width_bits / LEVEL_BITS) * LEVEL_BITS, lit(60)).cast("int")
    with_level = windows.where(first_ts <= last_ts).withColumn("_shift", shift)

    def to_cell(ts: Column) -> Column:
        return call_function("shiftright", ts, col("_shift"))

    exploded = with_level.withColumn(
        "_cell", explode(sequence(to_cell(first_ts), to_cell(last_ts)))
    )
    is_small = fits_broadcast(exploded)
    levels = with_level.groupBy(*keys, "_shift").agg(
        F.min(first_ts).alias("_from_ns"), F.max(last_ts).alias("_to_ns")
    )
    probes = join_lookup(df, levels, keys, small=is_small or fits_broadcast(levels))
    bucketed = probes.where("ts_ns BETWEEN _from_ns AND _to_ns").withColumn(
        "_cell", to_cell(col("ts_ns"))
    )
    bucketed = bucketed.drop("_from_ns", "_to_ns")
    pairs = join_lookup(
        bucketed if is_small else checkpoint_table(bucketed),
        exploded,
        ["_cell", "_shift", *keys],
        small=is_small,
    )
    return pairs.where(col("ts_ns").between(first_ts, last_ts)).drop("_shift", "_cell")


def split_into_chunks(intervals: DataFrame, length: Duration) -> DataFrame:
    """Split bounded intervals into half-open chunks of at most ``length`` that cover them exactly."""
    length_ns = duration_ns(length)
    start, end = col("start_ns"), col("end_ns")
    last_chunk = floor_div(end - start - 1, length_ns).cast("int")
    numbered = intervals.where(start < end).withColumn(
        "chunk_no", explode(sequence(lit(0), last_chunk))
    )
    chunk_start = start + col("chunk_no").cast("long") * length_ns
    chunk_end = chunk_start + least(lit(length_ns), end - chunk_start)
    return numbered.withColumns({"start_ns": chunk_start, "end_ns": chunk_end})
