"""Tests for atomic table writes and recovery after a failed job."""

from __future__ import annotations

from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from signalloom import RunStore, Signal
from signalloom.plans.quality.validation import validate_archive
from signalloom.plans.storage.reading_store import ReadingStore
from signalloom.session import create_small_df
from signalloom.sources.archive import VALUE_TYPES, Archive
from signalloom.sources.files import HadoopFileSystem
from signalloom.sources.table import PartitionedTable
from tests.building import T, make_archive, log, signal_row, collect_rows

MODE = {"mode_name": Signal("RUN:MODE", "string")}
FIRST = {"D.1:X": Signal("D.1:X")}
ADDED = {"D.1:Y": Signal("D.1:Y"), "w": Signal("D.1:W", "vector")}
COLUMNS = ["run_no", "ts_ns", "mode_name", "D.1:X", "event_flag"]
SMALL_SCHEMA = "run BIGINT, mode STRING, x BIGINT"
STORED_ROWS = [
    (1, T + 1, None, 1.0, False),
    (1, T + 2, "RAMP", None, True),
    (1, T + 5, "", 2.0, True),
    (2, T + 10, "", 3.0, False),
    (2, T + 12, "a/b=c", None, True),
]


@pytest.fixture(scope="module")
def archive(spark):
    return make_archive(
        spark,
        signals_string=[
            signal_row("RUN:MODE", T + offset, mode)
            for offset, mode in [(2, "RAMP"), (5, ""), (12, "a/b=c")]
        ],
        signals_scalar=[
            *(
                signal_row("D.1:X", T + offset, value)
                for offset, value in [(1, 1.0), (5, 2.0), (10, 3.0), (25, 4.0)]
            ),
            *(
                signal_row("D.1:Y", T + offset, value)
                for offset, value in [(3, 7.0), (5, 8.0), (11, 9.0)]
            ),
        ],
        signals_vector=[signal_row("D.1:W", T + 1, [1.0, None])],
        runs=[
            (1, T, T + 10),
            (2, T + 10, T + 20),
            (3, T + 20, T + 30),
            (4, T + 30, T + 40),
            (5, T + 40, None),
        ],
        run_modes=[
            (3, "RAMP", T, None),
            *(
                (run, "RAMP", T + offset, None)
                for run in (1, 2, 4, 5)
                for offset in (0, 1)
            ),
        ],
    )


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


def inject_failure_before_commit(monkeypatch, manifest: str) -> None:
    """Fail a write after its data files are on disk but before the given manifest is published."""
    original_publish = HadoopFileSystem.publish

    def failing_publish(fs: HadoopFileSystem, file: str, text: str) -> None:
        if file.endswith(manifest):
            raise OSError("stopped")
        original_publish(fs, file, text)

    monkeypatch.setattr(HadoopFileSystem, "publish", failing_publish)


def read_raw_parquet(spark, directory: Path) -> DataFrame:
    return spark.read.option("mergeSchema", True).parquet(str(directory))


def test_partition_overwrite_removes_old_directories(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path, ["run", "mode"], SMALL_SCHEMA)
    assert (table.read().columns, table.read().count()) == (["run", "mode", "x"], 0)

    table.write(
        create_small_df(spark, [(1, "A", 1), (1, "B", 2), (2, "A", 3)], SMALL_SCHEMA)
    )
    table.write(create_small_df(spark, [(1, "A", 4)], SMALL_SCHEMA), replace=[1])
    before_append_df = table.read()
    table.write(create_small_df(spark, [(2, "A", 5)], SMALL_SCHEMA))

    reopened = PartitionedTable(spark, tmp_path, ["run", "mode"], SMALL_SCHEMA)
    assert collect_rows(reopened.read()) == [(1, "A", 4), (2, "A", 3), (2, "A", 5)]
    assert collect_rows(
        read_raw_parquet(spark, tmp_path), "run", "mode", "x"
    ) == collect_rows(reopened.read())
    assert collect_rows(before_append_df) == [(1, "A", 4), (2, "A", 3)]
    assert not list(tmp_path.rglob("mode=B"))
    with pytest.raises(TypeError, match="stored as bigint"):
        table.write(table.read().withColumn("x", lit("text")))

    table.compact([2])
    assert collect_rows(table.read([2])) == [(2, "A", 3), (2, "A", 5)]
    assert len(table.read([2]).inputFiles()) == 1


@pytest.mark.parametrize("keep_history", [False, True])
def test_overwrite_always_retains_other_writers_data_in_history(
    spark, tmp_path, keep_history
):
    PartitionedTable(spark, tmp_path, ["run", "mode"], SMALL_SCHEMA).write(
        create_small_df(spark, [(1, "A", 1)], SMALL_SCHEMA)
    )
    table = PartitionedTable(
        spark, tmp_path, ["run", "mode"], SMALL_SCHEMA, keep_history=keep_history
    )
    table.write(create_small_df(spark, [(1, "B", 2), (2, "B", 3)], SMALL_SCHEMA))
    table.write(create_small_df(spark, [(1, "C", 4)], SMALL_SCHEMA), replace=[1, 2])

    assert collect_rows(read_raw_parquet(spark, tmp_path), "x") == [(4,)]
    (history_dir,) = tmp_path.glob("_history/*")
    assert (
        collect_rows(read_raw_parquet(spark, history_dir), "x")
        == [(1,), (2,), (3,)][: 2 + keep_history]
    )


@pytest.mark.parametrize("n_moves", range(4))
def test_write_interrupted_during_move_is_fully_readable_and_completed_by_next_writer(
    spark, tmp_path, monkeypatch, n_moves
):
    table = PartitionedTable(spark, tmp_path, ["run", "mode"], SMALL_SCHEMA)
    original_merge = HadoopFileSystem.merge
    move_counter = count()
    table.write(
        create_small_df(spark, [(1, "A", 1), (2, "A", 2), (3, "A", 3)], SMALL_SCHEMA)
    )

    def failing_merge(fs: HadoopFileSystem, source: str, target: str) -> None:
        if next(move_counter) == n_moves:
            raise OSError("stopped")
        original_merge(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(HadoopFileSystem, "merge", failing_merge)
        table.write(
            create_small_df(spark, [(1, "B", 4), (2, "A", 5)], SMALL_SCHEMA),
            replace=[1, 2],
        )

    reopened = PartitionedTable(spark, tmp_path, ["run", "mode"], SMALL_SCHEMA)
    expected = [(3,), (4,), (5,)]
    assert collect_rows(reopened.read(), "x") == expected
    reopened.settle()
    assert (
        collect_rows(read_raw_parquet(spark, tmp_path), "x")
        == collect_rows(reopened.read(), "x")
        == expected
    )


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    file = f"{tmp_path}/1.json"
    fs.publish(file, "é")
    with pytest.raises(FileExistsError):
        fs.publish(file, "other")
    assert fs.read(file) == "é"


def test_run_store_is_idempotent_and_partitioned_by_run_and_mode(
    spark, archive, tmp_path, caplog
):
    store = RunStore(spark, tmp_path)
    statuses = store.store(archive, [1, 2, 3, 4, 5, 9], MODE, FIRST)
    assert statuses == {
        1: "written",
        2: "written",
        3: "few_modes",
        4: "empty",
        5: "open",
        9: "unknown",
    }
    assert "skipped as few_modes: runs [3]" in caplog.text
    assert (1 in store, 4 in store) == (True, False)
    assert collect_rows(store.read(), *COLUMNS) == STORED_ROWS
    assert collect_rows(store.read([2], mode=""), *COLUMNS) == [STORED_ROWS[3]]
    assert list(tmp_path.glob("run_no=1/mode=RAMP/*.parquet"))

    mtimes_before = get_parquet_mtimes(tmp_path)
    assert store.store(archive, [1, 2], MODE, FIRST) == {1: "present", 2: "present"}
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_uncommitted_run_is_not_reported_as_present(
    spark, archive, tmp_path, monkeypatch
):
    inject_failure_before_commit(monkeypatch, "2.json")
    with pytest.raises(OSError, match="stopped"):
        RunStore(spark, tmp_path, runs_per_write=1).store(archive, [1, 2], MODE, FIRST)
    monkeypatch.undo()
    mtimes_before = get_parquet_mtimes(tmp_path)
    store = RunStore(spark, tmp_path)
    assert list(tmp_path.rglob("run_no=2")) and store.stored_runs() == {1}
    assert collect_rows(read_raw_parquet(spark, tmp_path), *COLUMNS) == STORED_ROWS[:3]

    assert store.store(archive, [1, 2], MODE, FIRST) == {1: "present", 2: "written"}
    assert collect_rows(store.read(), *COLUMNS) == STORED_ROWS
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    assert collect_rows(read_raw_parquet(spark, tmp_path), *COLUMNS) == STORED_ROWS


def test_add_signals_preserves_data_and_updates_only_selected_runs(
    spark, archive, tmp_path, monkeypatch
):
    store = RunStore(spark, tmp_path)
    store.store(archive, None, MODE, FIRST)
    creation_ns_before = dict(store.read().select("run_no", "creation_ns").collect())

    inject_failure_before_commit(monkeypatch, "2.json")
    with pytest.raises(OSError, match="stopped"):
        store.add_signals(archive, [1], ADDED)
    monkeypatch.undo()
    assert collect_rows(store.read(), *COLUMNS) == STORED_ROWS

    for _ in range(2):
        assert store.add_signals(archive, [1, 3], ADDED) == {
            1: "written",
            3: "not_stored",
        }
        assert collect_rows(store.read(), *COLUMNS, *ADDED) == [
            (*STORED_ROWS[0], None, [1.0, None]),
            (*STORED_ROWS[1], None, None),
            (1, T + 3, "RAMP", None, False, 7.0, None),
            (*STORED_ROWS[2], 8.0, None),
            *((*row, None, None) for row in STORED_ROWS[3:]),
        ]
    assert collect_rows(
        read_raw_parquet(spark, tmp_path), *store.read().columns
    ) == collect_rows(store.read())
    assert not list(tmp_path.glob("_history/*"))
    creation_ns_after = dict(store.read().select("run_no", "creation_ns").collect())
    assert (
        creation_ns_after[1] > creation_ns_before[1]
        and creation_ns_after[2] == creation_ns_before[2]
    )


def test_add_signals_populates_all_stored_state_columns_on_new_rows(
    spark, archive, tmp_path
):
    RunStore(spark, tmp_path).store(archive, [1], MODE | FIRST, {"w": ADDED["w"]})
    store = RunStore(spark, tmp_path)
    store.add_signals(archive, [1], {"y": Signal("D.1:Y")})
    assert collect_rows(store.read().where("y = 7"), "ts_ns", "mode_name", "D.1:X") == [
        (T + 3, "RAMP", 1.0)
    ]
    with pytest.raises(ValueError, match="other signals"):
        store.add_signals(archive, [1], {"y": Signal("D.1:X")})


def test_stores_last_run_using_signal_name_patterns(spark, archive, tmp_path):
    catalog = [
        (signal.name, "CTRL", signal.value_type, None, None)
        for signal in (MODE | FIRST).values()
    ]
    tables = {
        name: archive.table(name)
        for name in ("signals_string", "signals_scalar", "run_modes")
    }
    tables["runs"] = archive.table("runs").where("run_no <= 2")
    tables["signal_catalog"] = make_archive(spark, signal_catalog=catalog).table(
        "signal_catalog"
    )
    assert RunStore(spark, tmp_path).store(
        Archive(spark, tables=tables), "last", ["RUN:%"], ["%"]
    ) == {2: "written"}
    assert collect_rows(
        RunStore(spark, tmp_path).read(mode=""), "ts_ns", "RUN:MODE", "D.1:X"
    ) == [(T + 10, "", 3.0)]


def test_run_store_requires_mode_name_state(spark, archive, tmp_path):
    with pytest.raises(ValueError, match="mode_name"):
        RunStore(spark, tmp_path).store(archive, None, ADDED, FIRST)


def test_merge_inserts_only_new_keys_even_after_failure(
    spark, archive, tmp_path, monkeypatch
):
    store = ReadingStore(spark, tmp_path, archive.table("runs").dropna())
    initial_df = log(
        spark,
        [
            signal_row("A", T, 2.0, at=6),
            signal_row("A", T, 1.0, at=5),
            signal_row("A", T + 10, 4.0),
        ],
    )
    late_df = log(
        spark,
        [
            signal_row("A", T, 9.0, at=1),
            signal_row("A", T + 1, 8.0),
            signal_row("A", T + 10, 4.0),
        ],
    )
    assert collect_rows(store.merge(initial_df)) == [
        (1, 2, 1, 1, 1.0),
        (2, 1, 1, 1, 4.0),
    ]

    inject_failure_before_commit(monkeypatch, "2.json")
    with pytest.raises(OSError, match="stopped"):
        store.merge(late_df)
    monkeypatch.undo()
    assert collect_rows(store.merge(late_df)) == [(1, 2, 1, 2, 9.0), (2, 1, 0, 1, 4.0)]
    assert collect_rows(store.merge(late_df)) == [(1, 2, 0, 2, 9.0), (2, 1, 0, 1, 4.0)]
    assert len(list(tmp_path.glob("run_no=2/*.parquet"))) == 1


def test_validation_accepts_or_quarantines_every_row(spark, odd_dir, tmp_path):
    edge_case_archive = Archive(spark, odd_dir)
    validate_archive(edge_case_archive, str(tmp_path))
    for value_type in VALUE_TYPES:
        accepted, quarantined = (
            spark.read.parquet(
                f"{tmp_path}/signals_{value_type}/outcome={outcome}"
            ).collect()
            for outcome in ("accepted", "quarantine")
        )
        assert (
            len(accepted) + len(quarantined)
            == edge_case_archive.raw(value_type).count()
        )
        assert len({row[:3] for row in accepted}) == len(accepted) > 0
        assert {"missing", "repeat"} <= {row.verdict for row in quarantined}
