"""Tests for bin means, grid resampling, decimation, rollups and pivots."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from signalloom.functions.instants import SECOND
from signalloom.functions.names import named
from signalloom.operators.resample import (
    GRID_POINTS_PER_ROW,
    decimate_instants,
    onto_grid,
    subsample,
)
from signalloom.operators.reshape import FEW_COLUMNS, pivot
from signalloom.plans.reduction.pyramid import write_pyramid
from signalloom.session import MAX_COLUMNS_CONF
from signalloom.sources.archive import Archive
from tests.building import (
    NAN,
    T,
    sort_rows,
    log,
    signal_row,
    collect_rows,
    settings,
    write_archive,
)

END_NS = T + 15 * SECOND
HALF_BIN_NS = 5 * SECOND // 2
VECTOR_ROWS = [
    signal_row("V", T + 1, [3.0, 6.0]),
    signal_row("V", T, [5.0], at=2),
    signal_row("V", T, [1.0, 2.0, NAN], at=1),
    signal_row("V", T, [], at=0),
    signal_row("V", T, None),
]


def test_bin_means_are_timestamped_at_exact_bin_midpoint(spark):
    readings = {
        -1: 99.0,
        0: 1.0,
        1: 3.0,
        5 * SECOND - 1: 5.0,
        5 * SECOND: 7.0,
        15 * SECOND: NAN,
    }
    means_df = subsample(
        log(
            spark,
            [signal_row("A", T + offset, value) for offset, value in readings.items()],
        ),
        T,
        END_NS,
        "5s",
    )
    assert collect_rows(means_df, "ts_id", "ts_ns", "reading", "n_readings") == [
        (0, T + HALF_BIN_NS, 3.0, 3),
        (1, T + 3 * HALF_BIN_NS, 7.0, 1),
        (3, T + 7 * HALF_BIN_NS, None, 0),
    ]


def test_integers_are_averaged_as_doubles(spark):
    counts_df = log(spark, [signal_row("N", T, 1), signal_row("N", T + 1, 2)], "long")
    assert collect_rows(subsample(counts_df, T, END_NS), "reading") == [(1.5,)]


def test_variable_length_vectors_are_averaged_elementwise(spark):
    means_df = subsample(log(spark, VECTOR_ROWS, "vector"), T, END_NS, "5s")
    assert collect_rows(means_df, "reading", "n_elements") == [
        ([3.0, 4.0, None], [3, 2, 0])
    ]


def test_first_vector_per_bin_is_returned_unchanged(spark):
    first_df = subsample(
        log(spark, VECTOR_ROWS, "vector"), T, END_NS, "5s", vectors="first"
    )
    assert collect_rows(first_df, "source_ns", "reading") == [
        (T, pytest.approx([1.0, 2.0, NAN], nan_ok=True))
    ]


def test_subsample_rejects_strings_and_empty_windows(spark):
    with pytest.raises(TypeError, match="only numbers and vectors"):
        subsample(log(spark, [], "string"), T, END_NS)
    with pytest.raises(ValueError, match="not before"):
        subsample(log(spark, []), T, T)


def test_grid_fills_long_gap_from_samples_outside_window(spark, any_size):
    n_points = 2 * GRID_POINTS_PER_ROW + 5
    readings_df = log(
        spark,
        [
            signal_row("A", T + offset, float(offset))
            for offset in (-9, -3, n_points + 7, n_points + 9)
        ],
    )
    grid = collect_rows(
        onto_grid(readings_df, T, T + n_points - 1, 1),
        "ts_ns",
        "held",
        "age_ns",
        "interpolated",
    )
    assert grid == [
        (T + point, -3.0, point + 3, pytest.approx(point, abs=1e-9))
        for point in range(n_points)
    ]


def test_decimation_avoids_aliasing_on_periodic_timestamps(spark):
    timestamps_df = spark.range(10_000).select(
        (T + col("id") * 10 * SECOND).alias("ts_ns")
    )
    sampled_rows = set(decimate_instants(timestamps_df, 0.1).collect())
    assert abs(len(sampled_rows) - 1000) <= 200
    assert sampled_rows <= set(
        decimate_instants(timestamps_df.repartition(3), 0.2).collect()
    )


def test_pyramid_levels_are_independently_readable_and_weight_samples_equally(
    spark, tmp_path
):
    readings_df = log(
        spark,
        [
            signal_row("A", second * SECOND, value)
            for second, value in [(0, 1.0), (1, 2.0), (7, 6.0)]
        ],
    )
    write_pyramid(readings_df, str(tmp_path), [5, 10])
    coarse_df = spark.read.parquet(str(tmp_path / "width_s=10"))
    assert collect_rows(
        coarse_df, "n_samples", "mean_reading", "first_reading", "last_reading"
    ) == [(3, 3.0, 1.0, 6.0)]
    with pytest.raises(ValueError, match="multiple"):
        write_pyramid(readings_df, str(tmp_path), [5, 12])


@pytest.mark.parametrize("n_names", [3, FEW_COLUMNS + 1])
class TestPivot:
    @pytest.fixture
    def cells(self, n_names):
        return [
            (f"D.{i:02}:`x`", T + offset, float(i))
            for i in range(n_names)
            for offset in (0, i + 1)
        ]

    def test_unpivot_restores_input(self, spark, cells):
        wide_df = pivot(log(spark, [signal_row(*cell) for cell in reversed(cells)]))
        assert wide_df.columns == ["ts_ns", *sorted({name for name, _, _ in cells})]
        unpivoted = [
            (name, row.ts_ns, row[name])
            for row in wide_df.collect()
            for name in wide_df.columns[1:]
        ]
        assert sort_rows(cell for cell in unpivoted if cell[2] is not None) == cells

    def test_duplicate_keys_raise_unless_on_duplicate_is_first(self, spark, cells):
        name = cells[0][0]
        df = log(
            spark,
            [*(signal_row(*cell) for cell in cells), signal_row(name, T, -1.0, at=-1)],
        )
        strict_df = pivot(df)
        for action in (
            strict_df.collect,
            strict_df.count,
            strict_df.select("ts_ns", named(cells[-1][0])).collect,
        ):
            with pytest.raises(SparkRuntimeException, match="more than one row"):
                action()
        assert (
            pivot(df, on_duplicate="first")
            .where(col("ts_ns") == T)
            .select(named(name))
            .first()[0]
            == -1.0
        )

    def test_case_insensitive_name_collisions_are_disambiguated(
        self, spark, cells, tmp_path
    ):
        colliding_rows = [
            signal_row("D:TEMP", T, 1.0),
            signal_row("D:temp", T, 2.0),
            signal_row("TS_NS", T, 3.0),
        ]
        pivot(
            log(spark, [*(signal_row(*cell) for cell in cells), *colliding_rows])
        ).write.parquet(str(tmp_path / "wide"))
        wide_df = spark.read.parquet(str(tmp_path / "wide")).where(col("ts_ns") == T)
        assert collect_rows(
            wide_df.select(*map(named, ["D:TEMP", "D:temp#2", "TS_NS#2"]))
        ) == [(1.0, 2.0, 3.0)]


def test_pivot_over_column_limit_raises_instead_of_truncating(spark):
    df = log(spark, [signal_row(name, T, 1.0) for name in "ABC"])
    with settings(spark, {MAX_COLUMNS_CONF: "2"}), pytest.raises(
        ValueError, match="long form"
    ):
        pivot(df)
    assert pivot(df).columns == ["ts_ns", "A", "B", "C"]


def test_pyramid_limits_rows_per_task_at_every_level(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("signalloom.plans.reduction.pyramid.ROWS_PER_TASK", 50)
    readings_df = log(
        spark, [signal_row("D.1:X", hour * 3600 * 10**9, 1.0) for hour in range(600)]
    )
    levels_df = write_pyramid(readings_df, str(tmp_path), [5, 300])
    assert collect_rows(levels_df.groupBy("width_s").sum("n_samples")) == [
        (5, 600),
        (300, 600),
    ]
    rows_per_file_df = (
        spark.read.parquet(str(tmp_path)).groupBy("_metadata.file_path").count()
    )
    assert max(n_rows for _, n_rows in rows_per_file_df.collect()) <= 100


def test_pyramid_runs_no_extra_job_to_count_rows(spark, tmp_path):
    readings_df = log(
        spark, [signal_row("A", second * SECOND, 1.0) for second in range(20)]
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "pyramid")
    try:
        write_pyramid(readings_df, str(tmp_path), [5, 300, 3600])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    # Hot-bin detection and the three levels each run two jobs: one before the shuffle and one after.
    assert len(sc.statusTracker().getJobIdsForGroup("pyramid")) == 8


def test_pyramid_preserves_null_keys_and_deduplicates_timestamps(
    spark, tmp_path, any_size
):
    duplicate_rows = [signal_row("A", -1, 1.0)] * 40 + [signal_row("A", -1, 9.0, at=1)]
    null_key_rows = [
        signal_row(None, 0, 2.0, system=None),
        signal_row(None, 7 * SECOND, 4.0, system=None),
    ]
    levels_df = write_pyramid(
        log(spark, duplicate_rows + null_key_rows), str(tmp_path), [5, 10]
    )
    assert collect_rows(
        levels_df,
        "width_s",
        "variable_name",
        "bin_start_ns",
        "n_samples",
        "mean_reading",
    ) == [
        (5, None, 0, 1, 2.0),
        (5, None, 5 * SECOND, 1, 4.0),
        (5, "A", -5 * SECOND, 1, 1.0),
        (10, None, 0, 2, 3.0),
        (10, "A", -10 * SECOND, 1, 1.0),
    ]


@pytest.mark.parametrize(
    "rows", [[], [signal_row("A", T, NAN), signal_row("A", T, None)]]
)
def test_pyramid_writes_empty_levels_when_no_readings_are_valid(spark, tmp_path, rows):
    archive = Archive(spark, write_archive(tmp_path, {"signals_scalar": rows}))
    assert write_pyramid(
        archive.readings("scalar"), str(tmp_path / "levels"), [5, 10]
    ).isEmpty()
    assert all(
        spark.read.parquet(str(tmp_path / f"levels/width_s={width_s}")).isEmpty()
        for width_s in (5, 10)
    )
