"""Scalable ordered operations on time series: forward/backward fill, lag/lead and cumulative aggregates.

A window partitioned by signal sends a hot signal to a single task, and an unpartitioned window
sends the entire table to one. :class:`Series` range-partitions each series that is too large for
one task into slices of roughly equal row count. Window functions run within each slice, then a
second, small window over one summary row per slice computes the seed values for neighbouring
slices. Small series skip these steps. Results never depend on the slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    when,
)

from signalloom.functions.instants import MIN_TS_NS, MAX_TS_NS
from signalloom.functions.names import named
from signalloom.functions.readings import (
    INGESTION_TIME_EXPR,
    SIGNAL_KEYS,
    earliest,
    first_logged_per_column,
    newest,
    nan_to_null,
)
from signalloom.operators.skew import (
    KEY_HASH_COLUMN,
    KeyDistribution,
    fits_broadcast,
    join_lookup,
    key_hash,
    measure_load,
)
from signalloom.session import get_min_split_rows

# The row's slice index, or UNSLICED if its series is not sliced.
SLICE_COLUMN = "_slice"
UNSLICED = -1
# Spark's planning time doubles with each aliased column that a filter references.
MAX_FILTERED_SCANS = 4

_SLICE_RANGE_COLUMNS = ("_first_slice", "_last_slice")
_AGGREGATE_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Scan:
    """A cumulative aggregate over the preceding rows, or the following rows if ``backward`` is set.

    ``value`` is either an expression (nulls are ignored) or a column name (nulls and NaNs are ignored).
    If ``stamp`` is set, the result is a struct of the ``value`` and its timestamp ``ts_ns``.
    """

    value: Column | str
    fold: str = "nearest"
    backward: bool = False
    inclusive: bool = True
    stamp: bool = False

    def source(self, df: DataFrame) -> Column:
        """Return the scan's input expression."""
        return (
            nan_to_null(df, self.value) if isinstance(self.value, str) else self.value
        )

    def along(self, source: str, partition_cols: Sequence[str], order: str) -> Column:
        """Build the scan as a window expression whose cost is linear in the partition size."""
        window = Window.partitionBy(*partition_cols)
        if self.stamp:
            source = f"if({source} IS NULL, NULL, struct({order} AS ts_ns, {source} AS value))"
        if self.fold == "nearest" and self.backward:
            next_value = expr(f"lead({source}) IGNORE NULLS").over(
                window.orderBy(order)
            )
            return coalesce(expr(source), next_value) if self.inclusive else next_value
        # Spark recomputes a frame that ends at UNBOUNDED FOLLOWING for every row, so sort descending instead.
        window = window.orderBy(desc(order) if self.backward else order)
        frame_end = Window.currentRow if self.inclusive else -1
        agg_func = (
            partial(last, ignorenulls=True)
            if self.fold == "nearest"
            else _AGGREGATE_FUNCTIONS[self.fold]
        )
        return agg_func(expr(source)).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def total(self, source: str, order: str, has_duplicates: bool) -> Column:
        """Build the aggregate that summarizes a slice. For duplicate positions, use the first-logged row."""
        if self.fold != "nearest":
            return _AGGREGATE_FUNCTIONS[self.fold](source)
        boundary = (earliest if self.backward else newest)(
            named(source), order, INGESTION_TIME_EXPR if has_duplicates else "0"
        )
        return boundary if self.stamp else boundary["value"]

    def seeded(self, local_col: str, seed_col: str) -> Column:
        """Combine the slice-local result with the seed value from the other slices."""
        if self.fold == "sum":
            return expr(f"coalesce({local_col} + {seed_col}, {local_col}, {seed_col})")
        return {"nearest": coalesce, "min": least, "max": greatest}[self.fold](
            local_col, seed_col
        )


def forward_fill_scan(value: Column | str, *, stamp: bool = False) -> Scan:
    """Create a scan for the last non-null value at or before each row."""
    return Scan(value, stamp=stamp)


def backward_fill_scan(value: Column | str, *, stamp: bool = False) -> Scan:
    """Create a scan for the first non-null value at or after each row."""
    return Scan(value, backward=True, stamp=stamp)


def previous(value: Column | str, *, stamp: bool = False) -> Scan:
    """Create a scan for the last non-null value strictly before each row."""
    return Scan(value, inclusive=False, stamp=stamp)


def next_value_scan(value: Column | str, *, stamp: bool = False) -> Scan:
    """Create a scan for the first non-null value strictly after each row."""
    return Scan(value, backward=True, inclusive=False, stamp=stamp)


def cumulative_scan(
    agg_name: str,
    value: Column | str,
    *,
    backward: bool = False,
    inclusive: bool = True,
) -> Scan:
    """Create a scan for the cumulative ``sum``, ``min`` or ``max`` of a value."""
    if agg_name not in _AGGREGATE_FUNCTIONS:
        raise ValueError(
            f"fold must be one of {sorted(_AGGREGATE_FUNCTIONS)}, not {agg_name!r}"
        )
    return Scan(value, agg_name, backward, inclusive)


@dataclass(frozen=True)
class Series:
    """A DataFrame of ordered series, with each row assigned to a slice.

    Attributes:
        rows: The underlying DataFrame. Scans require ``keys`` and ``order`` to be non-null and jointly unique.
        keys: The columns that identify a series. If empty, the entire DataFrame is one series.
        order: The integer column that gives a row's position in its series.
        load: Skew statistics: which series are hot, and whether any single position is hot.
        n_slices: The total number of slices across the hot series, or 0 if there are none.
        log: The raw rows before deduplication, if the series was built from them.
        as_logged: The columns that still hold their first-logged value. Their per-slice summaries
            are aggregated directly from ``log``, which avoids a second shuffle of the rows.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: str
    load: KeyDistribution
    n_slices: int = 0
    log: DataFrame | None = None
    as_logged: frozenset[str] = frozenset()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = (),
        order: str = "ts_ns",
        longest: int | None = None,
    ) -> Series:
        """Build series from a DataFrame without deduplicating it.

        The input is sampled first, so checkpoint it if it is expensive to compute. Sampling is skipped
        if ``longest``, a known upper bound on series length, shows that no series needs slicing.
        """
        keys = tuple(keys)
        hashed_df = df.withColumn(KEY_HASH_COLUMN, key_hash(keys)) if keys else df
        skip_sampling = longest is not None and longest <= get_min_split_rows(
            df.sparkSession
        )
        distribution = (
            KeyDistribution(keys) if skip_sampling else measure_load(df, keys, order)
        )
        if not distribution.hot_hashes:
            return cls(hashed_df, keys, order, distribution)
        sliced_df = distribution.with_slices(hashed_df, **{SLICE_COLUMN: col(order)})
        if keys:
            sliced_df = sliced_df.withColumn(
                SLICE_COLUMN,
                when(distribution.is_hot(), col(SLICE_COLUMN)).otherwise(UNSLICED),
            )
        return cls(sliced_df, keys, order, distribution, distribution.n_slices)

    @classmethod
    def collapse(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        aggregates: Mapping[str, Column],
        order: str = "ts_ns",
    ) -> Series:
        """Build series by aggregating rows with the same key and position."""
        return cls.of(df, keys, order)._aggregated(aggregates)

    @classmethod
    def of_cells(
        cls, cells_df: DataFrame, columns: Iterable[str], keys: Sequence[str] = ()
    ) -> Series:
        """Build series with one row per key and timestamp, taking each column's first-logged value independently."""
        value_exprs = {
            name: nan_to_null(cells_df, name).alias(name) for name in columns
        }
        raw_series = cls.of(
            cells_df.select(*keys, "ts_ns", "logged_at", *value_exprs.values()), keys
        )
        series = raw_series._aggregated(first_logged_per_column(value_exprs))
        return replace(
            series, log=raw_series.rows, as_logged=frozenset(["ts_ns", *value_exprs])
        )

    @classmethod
    def of_samples(
        cls,
        readings_df: DataFrame,
        keys: Sequence[str] = SIGNAL_KEYS,
        order: str = "ts_ns",
    ) -> Series:
        """Drop null and NaN readings, then deduplicate to the first-logged one per signal and timestamp."""
        readings_df = readings_df.where(nan_to_null(readings_df, "reading").isNotNull())
        raw_series = cls.of(
            readings_df.select(*keys, order, "reading", "logged_at"), keys, order
        )
        if raw_series.load.has_hot_position:
            deduplicated_df = raw_series._aggregated(
                first_logged_per_column(["reading"])
            ).rows
        else:
            # Downstream windows need this sort anyway, so deduplication adds no extra cost.
            prev_position = lag(order).over(
                Window.partitionBy(*raw_series.partition).orderBy(order, "logged_at")
            )
            first_logged_df = raw_series.rows.withColumn(
                "_is_repeat", prev_position.eqNullSafe(col(order))
            ).where("NOT _is_repeat")
            deduplicated_df = first_logged_df.drop("_is_repeat", "logged_at")
        return replace(
            raw_series,
            rows=deduplicated_df,
            log=raw_series.rows,
            as_logged=frozenset([order, "reading"]),
        )

    @property
    def is_sliced(self) -> bool:
        """Whether any series is split into slices."""
        return self.n_slices > 0

    @property
    def identity(self) -> list[str]:
        """The columns that identify a whole series."""
        return [KEY_HASH_COLUMN, *self.keys] if self.keys else []

    @property
    def partition(self) -> list[str]:
        """The partition columns that identify a slice, or a whole series if none is sliced."""
        return (
            [*self.identity, SLICE_COLUMN]
            if SLICE_COLUMN in self.rows.columns
            else self.identity
        )

    def table(self) -> DataFrame:
        """Return the rows without the internal key hash and slice columns."""
        return self.rows.drop(KEY_HASH_COLUMN, SLICE_COLUMN)

    def apart(self, transform: Callable[[Series], DataFrame]) -> DataFrame:
        """Apply ``transform`` to sliced and unsliced series separately, so only the few sliced ones pay the overhead."""
        if not (self.is_sliced and self.keys):
            return transform(self)
        is_sliced_row = col(SLICE_COLUMN) != UNSLICED
        sliced_series = replace(self, rows=self.rows.where(is_sliced_row))
        unsliced_series = replace(
            self, rows=self.rows.where(~is_sliced_row), n_slices=0
        )
        return transform(sliced_series).unionByName(transform(unsliced_series))

    def join(
        self, lookup_df: DataFrame, how: str = "inner", *, small: bool | None = None
    ) -> DataFrame:
        """Join a lookup table on the keys like :func:`join_lookup`, avoiding another shuffle of the rows.

        A lookup that is too large to broadcast is co-partitioned with the rows and replicated for each slice.
        """
        small = fits_broadcast(lookup_df) if small is None else small
        if small or self.load.has_hot_position:
            return join_lookup(
                self.table(),
                lookup_df,
                self.keys,
                how,
                small=small,
                spread_like=self.log,
            )
        keyed_lookup_df = lookup_df.withColumn(KEY_HASH_COLUMN, key_hash(self.keys))
        if SLICE_COLUMN in self.partition:
            slice_indices = when(
                self.load.is_hot(), sequence(*_SLICE_RANGE_COLUMNS)
            ).otherwise(lit([UNSLICED]))
            keyed_lookup_df = (
                self._with_slice_range(keyed_lookup_df)
                .withColumn(SLICE_COLUMN, explode(slice_indices))
                .drop(*_SLICE_RANGE_COLUMNS)
            )
        return self.rows.join(keyed_lookup_df.hint("merge"), self.partition, how).drop(
            KEY_HASH_COLUMN, SLICE_COLUMN
        )

    def where(self, condition: Column) -> Series:
        """Return the series filtered by ``condition``."""
        return replace(self, rows=self.rows.where(condition), as_logged=frozenset())

    def with_columns(self, /, **columns: Column) -> Series:
        """Return the series with the given columns added or replaced."""
        return self._changed(self.rows.withColumns(columns), columns)

    def drop(self, *columns: str) -> Series:
        """Return the series without the given columns."""
        return self._changed(self.rows.drop(*columns), columns)

    def scan(self, /, **scans: Scan) -> Series:
        """Add or replace one column per scan, each computed over the whole series."""
        if not scans:
            return self
        scans_by_source = {
            f"_source{index}": scan for index, scan in enumerate(scans.values())
        }
        input_exprs = {
            source: scan.source(self.rows) for source, scan in scans_by_source.items()
        }
        local_exprs = {
            source: scan.along(source, self.partition, self.order)
            for source, scan in scans_by_source.items()
        }
        df = self.rows.withColumns(input_exprs)
        result_exprs = local_exprs.values()
        if self.is_sliced:
            seeds_df = self._seeds(
                scans_by_source, self._totals(scans_by_source, input_exprs)
            )
            df = df.withColumns(local_exprs).join(seeds_df, self.partition, "left")
            result_exprs = [
                scan.seeded(source, f"{source}_seed")
                for source, scan in scans_by_source.items()
            ]
        result_df = df.withColumns(dict(zip(scans, result_exprs)))
        return self._changed(
            result_df.drop(
                *scans_by_source, *(f"{source}_seed" for source in scans_by_source)
            ),
            scans,
        )

    def _with_slice_range(self, df: DataFrame) -> DataFrame:
        """Add the first and last slice index of each row's series."""
        return self.load.with_slices(
            df,
            **dict(
                zip(_SLICE_RANGE_COLUMNS, map(lit, (MIN_TS_NS, MAX_TS_NS)), strict=True)
            ),
        )

    def _changed(self, df: DataFrame, columns: Iterable[str]) -> Series:
        return replace(self, rows=df, as_logged=self.as_logged.difference(columns))

    def _aggregated(self, aggregates: Mapping[str, Column]) -> Series:
        """Aggregate to one row per key and position, in a single shuffle that downstream windows reuse.

        Map-side partial aggregation is used only when a single position has very many duplicates.
        """
        df = self.rows
        group_cols = [*self.partition, self.order]
        if self.partition and not self.load.has_hot_position:
            df = df.repartition(*self.partition)
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        aggregated_df = (
            df.groupBy(*group_cols).agg(*agg_exprs)
            if agg_exprs
            else df.select(*group_cols).distinct()
        )
        return replace(self, rows=aggregated_df)

    def _totals(
        self, scans: Mapping[str, Scan], input_exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Compute one summary row for each slice that has values to propagate."""
        use_raw_log = all(
            scan.fold == "nearest"
            and isinstance(scan.value, str)
            and scan.value in self.as_logged
            for scan in scans.values()
        )
        df = (
            (self.log if use_raw_log else self.rows)
            .withColumns(input_exprs)
            .where(f"{SLICE_COLUMN} != {UNSLICED}")
        )
        if len(scans) <= MAX_FILTERED_SCANS:
            df = df.where(" OR ".join(f"{source} IS NOT NULL" for source in scans))
        agg_exprs = [
            scan.total(source, self.order, use_raw_log).alias(source)
            for source, scan in scans.items()
        ]
        return df.groupBy(*self.partition).agg(*agg_exprs)

    def _seeds(self, scans: Mapping[str, Scan], summaries_df: DataFrame) -> DataFrame:
        """Compute each slice's seed values from the other slices of its series. No window exceeds ``n_slices`` rows."""
        seed_exprs = {
            f"{source}_seed": replace(scan, inclusive=False, stamp=False).along(
                source, self.identity, SLICE_COLUMN
            )
            for source, scan in scans.items()
        }
        # A slice with no summary row gets its seeds from the next summary row, or from the last if none follows.
        slice_window = Window.partitionBy(*self.identity).orderBy(SLICE_COLUMN)
        first_slice, last_slice = map(col, _SLICE_RANGE_COLUMNS)
        last_target = when(
            lead(SLICE_COLUMN).over(slice_window).isNull(), last_slice
        ).otherwise(col(SLICE_COLUMN))
        target_slices = sequence(
            coalesce(lag(SLICE_COLUMN).over(slice_window) + 1, first_slice), last_target
        )
        seeded_summaries_df = self._with_slice_range(summaries_df).withColumns(
            {**seed_exprs, "_served": target_slices}
        )
        targets_df = seeded_summaries_df.withColumn("_target", explode("_served"))

        def build_seed(source: str, scan: Scan) -> Column:
            """Build the target slice's seed, including this row's own summary if it precedes the target in scan order."""
            seed_col = f"{source}_seed"
            precedes_target = expr(
                f"_target {'<' if scan.backward else '>'} {SLICE_COLUMN}"
            )
            return (
                when(precedes_target, scan.seeded(source, seed_col))
                .otherwise(col(seed_col))
                .alias(seed_col)
            )

        return targets_df.select(
            *self.identity,
            col("_target").alias(SLICE_COLUMN),
            *map(build_seed, scans, scans.values()),
        )
