"""Tests for physical plan properties that affect scalability: pushdown, pruning, shuffles and join strategies."""

from __future__ import annotations

import re
from collections import Counter

import pytest

import signalloom as sl
from signalloom.jobs import JOBS
from signalloom.operators.series import SLICE_COLUMN
from signalloom.session import MIN_SPLIT_ROWS_CONF
from tests.building import get_physical_plan, settings


@pytest.fixture
def plan(spark, sample_dir, name) -> str:
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        return get_physical_plan(JOBS[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("extract_by_variable", "StringStartsWith(variable_name,MAG.S)"),
        ("extract_by_entity_exact", "EqualTo(system_name,CTRL)"),
        ("extract_wide", "In(variable_name"),
        ("last_completed_run_extract", "In(variable_name"),
        ("merge_state_samples", "In(variable_name"),
        ("group_over_mode_window", "In(variable_name"),
        ("request_batch_extract", "In(system_name"),
    ],
)
def test_name_and_time_range_filters_are_pushed_down(plan, pushed):
    expected = [pushed, "GreaterThanOrEqual(ts_ns", "LessThanOrEqual(ts_ns"]
    assert any(
        all(predicate in filters for predicate in expected)
        for filters in re.findall(r"PushedFilters: .*", plan)
    )


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("extract_by_variable", 0),
        ("run_raw_extract", 0),
        ("subsample_scalar", 1),
        ("subsample_vector_mean", 1),
        ("extract_wide", 1),
        ("pivot_device_fields", 1),
        ("merge_state_samples", 1),
        ("samples_with_machine_state", 1),
        ("device_state_merge", 1),
        ("setpoint_excursions", 1),
        ("rolling_statistics", 1),
        ("logging_gaps", 1),
        ("sigma_clipped_baseline", 1),
        ("run_time_weighted_means", 2),
        ("deadband_compression", 1),
        ("waveform_spectrum_peak", 1),
    ],
)
def test_plan_has_expected_shuffles_and_no_nested_loop_joins_or_python_udfs(
    plan, n_shuffles
):
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == n_shuffles
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


@pytest.mark.parametrize(
    ("name", "is_sliced", "n_scans", "n_shuffles", "n_helper_jobs"),
    [
        ("subsample_scalar", False, 2, 1, 0),
        ("merge_state_samples", False, 1, 1, 6),
        ("interpolate_scalar", True, 2, 3, 2),
        ("device_state_merge", True, 4, 3, 2),
        ("logging_gaps", True, 2, 1, 18),
    ],
)
def test_cluster_scale_plans_limit_scans_shuffles_and_jobs(
    spark, sample_dir, name, is_sliced, n_scans, n_shuffles, n_helper_jobs
):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", f"plan-{name}")
    try:
        with settings(
            spark, {"spark.sql.shuffle.partitions": "200", MIN_SPLIT_ROWS_CONF: "1000"}
        ):
            plan = get_physical_plan(JOBS[name](spark, sample_dir))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    node_counts = Counter(
        re.findall(r"^\(\d+\) (Scan parquet|Exchange)", plan, re.MULTILINE)
    )
    assert (
        SLICE_COLUMN in plan,
        node_counts["Scan parquet"],
        node_counts["Exchange"],
    ) == (is_sliced, n_scans, n_shuffles)
    assert len(sc.statusTracker().getJobIdsForGroup(f"plan-{name}")) <= n_helper_jobs


@pytest.mark.parametrize(
    "name",
    [
        "run_raw_extract",
        "merge_state_samples",
        "group_over_runs",
        "fault_context_extract",
    ],
)
def test_no_broadcast_above_threshold(as_if_huge, plan):
    assert not re.search("Broadcast|CartesianProduct", plan)


@pytest.mark.parametrize(
    "name", ["catalog_coverage", "approx_frame_sizes", "run_time_chunks"]
)
def test_row_count_jobs_prune_reading_column(plan):
    assert not re.search(r"ReadSchema: .*reading", plan)


def test_distant_runs_are_pushed_down_as_separate_time_ranges(spark, sample_dir):
    archive = sl.Archive(spark, sample_dir)
    first, *_, last = archive.table("runs").dropna().orderBy("start_ns").collect()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_physical_plan(
            sl.rows_by_run(archive, [first.run_no, last.run_no], ["%"]).rows
        )
    range_filters = (
        f"And(GreaterThanOrEqual(ts_ns,{run[1]}),LessThanOrEqual(ts_ns,{run[2] - 1}))"
        for run in (first, last)
    )
    assert f"Or({','.join(range_filters)})" in plan
