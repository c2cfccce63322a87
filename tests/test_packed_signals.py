"""Tests for merged tables that pack signals into map columns keyed by signal name."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, size, spark_partition_id

import signalloom as sl
from signalloom.plans.storage.queries import (
    last_run_merge_by_patterns,
    run_store_by_patterns,
)
from tests.building import T, signal_row, collect_rows, write_archive

MAGNET_SIGNALS = [f"MAG.{i:03}" for i in range(250)]


@pytest.fixture(scope="module")
def magnets_dir(spark, tmp_path_factory) -> str:
    """Write a single-run archive with a distinct sample timestamp per magnet. All setpoints but the first predate the run."""
    scalars = [
        signal_row(f"{name}:MEASURED", T + i, float(i))
        for i, name in enumerate(MAGNET_SIGNALS)
    ]
    scalars += [
        signal_row(f"{name}:SETPOINT", T - 1 if i else T + 7, 0.5)
        for i, name in enumerate(MAGNET_SIGNALS)
    ]
    tables = {
        "signals_scalar": [
            *scalars,
            signal_row("RING.A:X", T, 1.0),
            signal_row("RING.a:x", T, 2.0),
        ],
        "signals_string": [signal_row("RUN:MODE", T - 1, "RAMP")],
        "signals_vector": [signal_row("RING.SLOT:CHARGES", T, [1.0, 2.0])],
    }
    catalog = [
        (row[2], "CTRL", name.split("_")[1], None, None)
        for name, rows in tables.items()
        for row in rows
    ]
    run_tables = {
        "runs": [(1, T, T + 1000)],
        "run_modes": [(1, "RAMP", T, T + 500), (1, "TUNE", T + 500, T + 1000)],
    }
    return write_archive(
        tmp_path_factory.mktemp("magnets"),
        {**tables, **run_tables, "signal_catalog": catalog},
    )


def test_run_store_by_patterns_writes_sparse_maps(spark, magnets_dir, tmp_path):
    readings_df = run_store_by_patterns(spark, magnets_dir, str(tmp_path)).where(
        "reading IS NOT NULL"
    )
    assert collect_rows(readings_df, "variable_name", "ts_ns", "reading") == [
        *((f"{name}:MEASURED", T + i, i) for i, name in enumerate(MAGNET_SIGNALS)),
        ("RING.A:X", T, 1.0),
        ("RING.SLOT:CHARGES", T, 3.0),
        ("RING.a:x", T, 2.0),
    ]
    stored_df = spark.read.parquet(str(tmp_path))
    assert len(stored_df.columns) < 10 and stored_df.count() == len(MAGNET_SIGNALS)
    first_row, second_row = stored_df.orderBy("ts_ns").take(2)
    assert first_row.vector_samples == {"RING.SLOT:CHARGES": [1.0, 2.0]}
    assert second_row.scalar_samples == {"MAG.001:MEASURED": 1.0}


def test_add_signals_merges_into_existing_map_columns(spark, magnets_dir, tmp_path):
    archive = sl.Archive(spark, magnets_dir)
    sl.RunStore(spark, str(tmp_path), pack_sampled=True).store(
        archive, None, "RUN:MODE", ["RING.A:X", "MAG.002:M%"]
    )
    store = sl.RunStore(spark, str(tmp_path))
    store.add_signals(archive, 1, ["MAG.000:M%", "MAG.001:M%"])
    assert collect_rows(store.read(), "ts_ns", "RUN:MODE", "scalar_samples") == [
        (T, "RAMP", {"RING.A:X": 1.0, "MAG.000:MEASURED": 0.0}),
        (T + 1, "RAMP", {"MAG.001:MEASURED": 1.0}),
        (T + 2, "RAMP", {"MAG.002:MEASURED": 2.0}),
    ]


def test_last_run_merge_packs_states_and_limits_file_size(
    spark, magnets_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("signalloom.plans.storage.queries.STATE_VALUES_PER_FILE", 100)
    readings_df = last_run_merge_by_patterns(spark, magnets_dir, str(tmp_path / "run"))
    assert collect_rows(
        readings_df.where("variable_name LIKE '%:SETPOINT'"),
        "variable_name",
        "ts_ns",
        "reading",
    ) == [
        (f"{name}:SETPOINT", ts_ns, 0.5)
        for name in MAGNET_SIGNALS
        for ts_ns in (T + 7, T + 2_500_000_000)
    ]
    stored_df = spark.read.parquet(str(tmp_path / "run"))
    assert len(stored_df.columns) < 10 and len(stored_df.inputFiles()) == 2
    assert [row.string_states for row in stored_df.collect()] == [
        {"RUN:MODE": "RAMP"}
    ] * 2


def test_forward_fill_of_few_rows_with_many_states_uses_multiple_partitions(
    spark, magnets_dir, monkeypatch
):
    monkeypatch.setattr("signalloom.operators.many_states.CELLS_PER_SLICE", 10_000)
    monkeypatch.setattr("signalloom.operators.many_states.MIN_SLICE_ROWS", 1)
    archive = sl.Archive(spark, magnets_dir)
    time_scaled_df = archive.raw("scalar").withColumn(
        "ts_ns", (col("ts_ns") - T) * 1000 + T
    )
    runs_df = archive.table("runs").withColumn("end_ns", lit(T + 10**6))
    archive = sl.Archive(
        spark, magnets_dir, {"signals_scalar": time_scaled_df, "runs": runs_df}
    )
    merged_df = sl.merge_runs(
        archive, 1, "%:SETPOINT", "%:MEASURED", pack_sampled=True, pack_states=True
    )
    actual = collect_rows(
        merged_df.select("ts_ns", size("scalar_states"), spark_partition_id())
    )
    assert [n_states for _, n_states, _ in actual] == [249] * 7 + [250] * 243
    assert len({partition_id for *_, partition_id in actual}) == 6
