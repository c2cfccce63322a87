"""Tests that streaming results are correct regardless of row order, batching and restarts."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from signalloom.functions.instants import DAY, HOUR, SECOND
from signalloom.jobs import JOBS
from signalloom.sources import table as table_module
from signalloom.sources.archive import Archive
from signalloom.sources.files import HadoopFileSystem
from signalloom.sources.table import PartitionedTable
from signalloom.streaming.live import epoch_day
from signalloom.streaming.runs import RunPartitionedRows
from signalloom.streaming.summaries import LastValues, LoggingSessions
from tests.building import (
    NAN,
    make_archive,
    log,
    signal_row,
    get_physical_plan,
    collect_rows,
    write_archive,
)
from tests.comparing import assert_matches_sql
from tests.odd_archive import RUN_MODES, START, make_edge_case_tables

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
APPENDING_JOBS = [
    name
    for name in STREAMING_JOBS
    if name not in ("stream_last_values", "stream_run_intervals")
]
STREAMED_TABLES = ["signals_scalar", "signals_long", "signals_string"]
MAX_TABLES_PER_JOB = 3


def run_with_restart_after_each_commit(
    monkeypatch, run_job: Callable[[], DataFrame]
) -> None:
    """Run a job to completion, forcing a restart after each table commit but before Spark checkpoints the batch."""
    original_publish = HadoopFileSystem.publish

    def publish_then_fail(fs: HadoopFileSystem, file: str, text: str) -> None:
        original_publish(fs, file, text)
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patch:
        patch.setattr(HadoopFileSystem, "publish", publish_then_fail)
        for n_restarts in range(MAX_TABLES_PER_JOB + 1):
            try:
                run_job()
            except StreamingQueryException as exc:
                assert "stopped on purpose" in str(exc)
            else:
                assert n_restarts > 0
                return
    pytest.fail("the job wrote a batch again after a restart")


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_out_of_order_batches_with_restarts_match_single_batch_result(
    spark, tmp_path, monkeypatch, name
):
    tables = make_edge_case_tables()
    archive_path = tmp_path / "archive"
    archive_dir = write_archive(
        archive_path, {"run_modes": tables["run_modes"], "signals_vector": ()}
    )

    def run_job() -> DataFrame:
        return JOBS[name](spark, archive_dir, str(tmp_path / "live"))

    write_archive(
        archive_path, {table: tables[table][0::2] for table in STREAMED_TABLES}, part=0
    )
    run_job()
    write_archive(
        archive_path, {table: tables[table][1::2] for table in STREAMED_TABLES}, part=1
    )
    run_with_restart_after_each_commit(monkeypatch, run_job)
    write_archive(archive_path, dict.fromkeys(STREAMED_TABLES, ()), part=2)
    assert_matches_sql(run_job().toArrow(), JOBS[name], archive_dir)


def run_job_incrementally(spark, tmp_path, name: str, *batches: dict) -> DataFrame:
    """Run the job after writing each input batch and return the final result."""
    for part, tables in enumerate(batches):
        result_df = JOBS[name](
            spark,
            write_archive(tmp_path / "archive", tables, part),
            str(tmp_path / "live"),
        )
    return result_df


def test_late_status_corrects_subsequent_days_until_next_status(spark, tmp_path):
    enriched_df = run_job_incrementally(
        spark,
        tmp_path,
        "stream_state_enrich",
        {
            "signals_scalar": [
                signal_row("D:MEASURED", START + day * DAY, float(day))
                for day in (0, 3, 6)
            ],
            "signals_string": [signal_row("D:STATUS", START + 5 * DAY, "OFF")],
        },
        {
            "signals_string": [
                signal_row("D:STATUS", START + DAY, "WARN"),
                signal_row("D:STATUS", START + DAY + 1, "ON"),
            ]
        },
        {"signals_scalar": [signal_row("D:MEASURED", START + 9 * DAY, 9.0)]},
    )
    assert collect_rows(enriched_df, "measured", "status") == [
        (0.0, None),
        (3.0, "ON"),
        (6.0, "OFF"),
        (9.0, "OFF"),
    ]
    assert (
        len(list(tmp_path.glob(f"live/enriched/day={START // DAY + 6}/*.parquet"))) == 1
    )


def test_batch_enrichment_uses_one_shuffle_without_rescan_or_merge_on_read(
    spark, tmp_path, monkeypatch
):
    plans, original_write = {}, PartitionedTable.write

    def capture_plan_and_write(
        table: PartitionedTable, df: DataFrame, **options
    ) -> set[int]:
        plans[table.path] = get_physical_plan(df)
        return original_write(table, df, **options)

    monkeypatch.setattr(PartitionedTable, "write", capture_plan_and_write)
    batch = {
        "signals_scalar": [signal_row("D:MEASURED", START + 1, 1.0)],
        "signals_string": [signal_row("D:STATUS", START, "ON")],
    }
    enriched_df = run_job_incrementally(spark, tmp_path, "stream_state_enrich", batch)
    enrichment_plan = plans[str(tmp_path / "live/enriched")]
    assert re.findall(
        r"^\(\d+\) (Scan parquet|Exchange)", enrichment_plan, re.MULTILINE
    ) == ["Exchange"]
    assert "Exchange" not in get_physical_plan(enriched_df)
    assert collect_rows(enriched_df, "measured", "status") == [(1.0, "ON")]


def test_filters_and_deduplicates_measurements_in_days_with_one_or_multiple_appends(
    spark, tmp_path, any_size
):
    duplicate_rows = [
        signal_row("D:MEASURED", START + day * DAY, float(at), at)
        for day in (0, 1)
        for at in (5, 5, 7)
    ]
    invalid_rows = [
        signal_row("D:MEASURED", START + 1, NAN),
        signal_row("D:MEASURED", START + 2, None),
    ]
    status_rows = [
        signal_row("D:STATUS", START, status, at)
        for status, at in [(None, 0), ("", 1), ("", 1), ("OFF", 2)]
    ]
    enriched_df = run_job_incrementally(
        spark,
        tmp_path,
        "stream_state_enrich",
        {"signals_scalar": [], "signals_string": []},
        {
            "signals_scalar": duplicate_rows + invalid_rows,
            "signals_string": status_rows,
        },
        {
            "signals_scalar": [
                signal_row("D:MEASURED", START, 3.0, 3),
                *[signal_row("D:MEASURED", START, 4.0, system=None)] * 2,
            ]
        },
    )
    assert collect_rows(enriched_df) == [
        (None, "D", START, 4.0, None, None),
        ("CTRL", "D", START, 3.0, "", START),
        ("CTRL", "D", START + DAY, 5.0, "", START),
    ]


def test_statuses_from_interrupted_batch_enrich_later_batches(
    spark, tmp_path, monkeypatch
):
    batch = {
        "signals_scalar": [signal_row("D:MEASURED", START + 3, 3.0)],
        "signals_string": [
            signal_row("D:STATUS", START, "ON"),
            signal_row("D:STATUS", START + 2, "OFF"),
        ],
    }
    archive_dir = write_archive(tmp_path / "archive", batch)
    run_job = partial(
        JOBS["stream_state_enrich"], spark, archive_dir, str(tmp_path / "live")
    )
    run_with_restart_after_each_commit(monkeypatch, run_job)
    write_archive(
        tmp_path / "archive",
        {"signals_scalar": [signal_row("D:MEASURED", START + 1, 1.0)]},
        part=1,
    )
    assert collect_rows(run_job(), "measured", "status") == [(1.0, "ON"), (3.0, "OFF")]


@pytest.mark.parametrize(
    ("name", "n_written"),
    [
        ("stream_subsample_scalar", 3),
        ("stream_logging_sessions", 3),
        ("stream_run_store", 3),
        # Two logged readings, plus the aligned pair for the late reading.
        ("stream_pair_alignment", 3),
        # One status written to two tables, one new measurement, and two measurements corrected by that status.
        ("stream_state_enrich", 5),
    ],
)
def test_small_batch_with_late_data_writes_only_affected_rows(
    spark, tmp_path, name, n_written
):
    hours = range(4 * 24)
    signals = ["D:MEASURED", "E:MEASURED", "RING.DC:CHARGE_A", "RING.DC:CHARGE_B"]
    backlog = {
        "signals_scalar": [
            signal_row(signal, START + hour * HOUR, 1.0)
            for signal in signals
            for hour in hours
        ],
        "signals_string": [
            signal_row(f"{device}:STATUS", START + hour * HOUR, "ON")
            for device in "DE"
            for hour in (0, 30)
        ],
        "run_modes": [(1, "STABLE", START, None)],
        **dict.fromkeys(["signals_long", "signals_vector"], ()),
    }
    now_ns = START + 100 * HOUR
    late_ns = START + 28 * HOUR - 1
    batch = {
        "signals_scalar": [
            signal_row(signals[0], now_ns, 2.0),
            signal_row(signals[2], now_ns, 2.0),
            signal_row(signals[2], late_ns, 2.0),
        ],
        "signals_string": [signal_row("D:STATUS", late_ns, "WARN")],
    }
    run_job_incrementally(spark, tmp_path, name, backlog)
    files_before = set((tmp_path / "live").rglob("*.parquet"))
    result_df = JOBS[name](
        spark,
        write_archive(tmp_path / "archive", batch, part=1),
        str(tmp_path / "live"),
    )
    files_after = set((tmp_path / "live").rglob("*.parquet"))

    assert files_before < files_after
    assert (
        sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        == n_written
    )
    assert_matches_sql(result_df.toArrow(), JOBS[name], str(tmp_path / "archive"))


@pytest.mark.parametrize("name", APPENDING_JOBS)
def test_compaction_limits_file_count_and_preserves_results(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(table_module, "MIN_APPENDS_TO_COMPACT", 2)
    tables = make_edge_case_tables()
    batches = [
        {table: tables[table][offset::2] for table in STREAMED_TABLES}
        for offset in (0, 1)
    ]
    result_df = run_job_incrementally(
        spark,
        tmp_path,
        name,
        {**batches[0], "run_modes": RUN_MODES, "signals_vector": ()},
        batches[1],
    )
    assert_matches_sql(result_df.toArrow(), JOBS[name], str(tmp_path / "archive"))
    files = [
        file
        for file in (tmp_path / "live").rglob("*.parquet")
        if "_history" not in file.parts
    ]
    assert len(files) == len({file.parent for file in files})
    if name == "stream_run_store":
        assert spark.read.parquet(str(tmp_path / "live/filed")).count() == sum(
            row.n_rows for row in result_df.collect()
        )


def test_run_modes_are_reloaded_once_per_batch(spark, tmp_path):
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(batch.num_rows)
            yield batch

    def make_instrumented_archive(*mode_intervals: tuple) -> Archive:
        run_modes_df = make_archive(spark, run_modes=mode_intervals).table("run_modes")
        return Archive(
            spark,
            tables={
                "run_modes": run_modes_df.mapInArrow(count_rows, run_modes_df.schema)
            },
        )

    ramp = (1, "RAMP", 0, 2)
    stable = (1, "STABLE", 2, None)
    store = RunPartitionedRows(spark, tmp_path, make_instrumented_archive(ramp))
    for batch_id in range(2):
        store.absorb(log(spark, [signal_row("A", batch_id, 1.0)]), batch_id)
        assert n_rows_read.value == batch_id + 1
    store.archive = make_instrumented_archive(ramp, stable)
    store.absorb(log(spark, [signal_row("A", 2, 1.0)]), 2)
    assert collect_rows(store.read(), "ts_ns", "mode_name") == [
        (0, "RAMP"),
        (1, "RAMP"),
        (2, "STABLE"),
    ]


@pytest.mark.parametrize(
    ("stays", "filed"),
    [
        ([], {}),
        (
            [
                *[(1, "RAMP", 1, 4)] * 2,
                (2, None, 2, 3),
                (3, "TUNE", None, 9),
                (4, "IDLE", 5, 4),
                (5, "EJECT", 5, None),
            ],
            {1: (1, "RAMP"), 2: (2, None), 3: (1, "RAMP"), 5: (5, "EJECT")},
        ),
    ],
)
def test_each_row_is_stored_once_as_matched_or_unmatched_for_any_mode_intervals(
    spark, tmp_path, any_size, stays, filed
):
    store = RunPartitionedRows(
        spark,
        tmp_path / "live",
        Archive(spark, write_archive(tmp_path, {"run_modes": stays})),
    )
    store.absorb(
        log(spark, [signal_row(None, ts_ns, None) for ts_ns in range(6)] * 2), 0
    )
    assert collect_rows(store.read(), "ts_ns", "run_no", "mode_name") == [
        (ts_ns, *filed[ts_ns]) for ts_ns in filed
    ]
    assert collect_rows(store.unfiled.read(), "ts_ns") == [
        (ts_ns,) for ts_ns in range(6) if ts_ns not in filed
    ]


def test_late_reading_is_paired_across_day_boundary(spark, tmp_path):
    pairs_df = run_job_incrementally(
        spark,
        tmp_path,
        "stream_pair_alignment",
        {"signals_scalar": [signal_row("RING.DC:CHARGE_A", START - 1, 6.0)]},
        {
            "signals_scalar": [
                signal_row("RING.DC:CHARGE_B", START + offset, 3.0)
                for offset in (999_999, 1_000_000)
            ]
        },
    )
    assert collect_rows(pairs_df, "a_ns", "b_ns", "ratio") == [
        (START - 1, START + 999_999, 2.0)
    ]


def test_late_run_number_splits_interval_and_correction_merges_it(spark, tmp_path):
    def make_run_number_batch(*changes: tuple[int, int, int]) -> dict:
        return {
            "signals_long": [
                signal_row("RUN:NUMBER", START + day * DAY, run_no, at)
                for day, run_no, at in changes
            ]
        }

    batches = [
        make_run_number_batch((0, 6, 9), (1, 7, 9), (4, 7, 9)),
        make_run_number_batch((2, 8, 9)),
    ]
    split_df = run_job_incrementally(
        spark, tmp_path / "split", "stream_run_intervals", *batches
    )
    assert [row[1] for row in collect_rows(split_df, "start_ns", "run_no")] == [
        6,
        7,
        8,
        7,
    ]
    merged_df = run_job_incrementally(
        spark,
        tmp_path / "joined",
        "stream_run_intervals",
        *batches,
        make_run_number_batch((2, 7, 1)),
    )
    assert collect_rows(merged_df) == [
        (6, START, START + DAY, 1),
        (7, START + DAY, None, 3),
    ]


def test_late_row_merges_two_sessions(spark, tmp_path):
    for part, offsets in enumerate([(-600, 600, 1201), (0,)]):
        write_archive(
            tmp_path,
            {
                "signals_scalar": [
                    signal_row("A", START + offset * SECOND, None) for offset in offsets
                ]
            },
            part,
        )
    stream = Archive(spark, tmp_path).stream("scalar", batch_bytes=1)
    live_table = LoggingSessions(spark, tmp_path / "live", "600s")
    sessions_df = live_table.catch_up(stream)
    assert live_table.result.has_batch(1)
    assert collect_rows(sessions_df, "first_ns", "n_rows") == [
        (START - 600 * SECOND, 3),
        (START + 1201 * SECOND, 1),
    ]


def test_partitioned_source_supports_batch_and_streaming_reads(spark, tmp_path):
    source_df = log(
        spark,
        [
            signal_row("A", 1, 1.0),
            signal_row("A", DAY, 2.0),
            signal_row("A", 2, 3.0, system="INJ"),
        ],
    )
    writer = source_df.select("*", epoch_day("ts_ns")).write.partitionBy(
        "day", "system_name"
    )
    writer.parquet(str(tmp_path / "signals_scalar.parquet"))
    archive = Archive(spark, tmp_path)
    assert collect_rows(archive.raw("scalar")) == collect_rows(source_df)
    latest_df = LastValues(spark, tmp_path / "live").catch_up(archive.stream("scalar"))
    assert collect_rows(latest_df, "system_name", "reading") == [
        ("CTRL", 2.0),
        ("INJ", 3.0),
    ]


def test_active_streaming_query_keeps_table_up_to_date(spark, tmp_path):
    live_table = LastValues(spark, tmp_path / "live")
    assert live_table.read().count() == 0
    write_archive(
        tmp_path,
        {"signals_scalar": [signal_row("A", 2, 2.0), signal_row("A", 1, 1.0, at=9)]},
    )
    query = live_table.follow(
        Archive(spark, tmp_path).stream("scalar"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive and collect_rows(live_table.read(), "reading") == [(2.0,)]
    finally:
        query.stop()
