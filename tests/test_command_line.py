"""Tests for the CLI, the checkpoint directory and session configuration."""

from __future__ import annotations

import pytest
from pyspark import SparkContext

from signalloom.__main__ import main
from signalloom.jobs import JOBS
from signalloom.session import (
    CHECKPOINT_DIR_CONF,
    get_broadcast_threshold,
    get_checkpoint_dir,
    written,
)
from tests.building import collect_rows, settings


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_run_writes_result_to_output_dir(spark, odd_dir, tmp_path):
    main(["run", "run_timeline", odd_dir, "--output", str(tmp_path / "out")])
    assert collect_rows(spark.read.parquet(str(tmp_path / "out"))) == collect_rows(
        JOBS["run_timeline"](spark, odd_dir)
    )


def test_run_rejects_target_option_for_job_without_target_table(capsys):
    with pytest.raises(SystemExit):
        main(["run", "run_timeline", "archive", "--target", "store"])
    assert "--output" in capsys.readouterr().err


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    files = written(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_cluster_requires_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda context: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, default: default)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_checkpoint_dir(spark)


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("512", 512), ("10MB", 10 << 20), ("2g", 2 << 30)],
)
def test_get_broadcast_threshold_parses_size_units(spark, setting, limit):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == limit
