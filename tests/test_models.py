"""Tests that validate fitted models against brute-force references or on held-out data."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalloom.functions.instants import to_ns
from signalloom.functions.readings import DEVICE_KEYS, SAMPLE_KEYS
from signalloom.jobs import JOBS
from signalloom.operators.series import Series
from signalloom.plain_sql import get_sql_path
from signalloom.plans.models import shapes
from signalloom.plans.models.calibration import (
    MAX_EXCESS_ERROR,
    fit_least_absolute_line,
    fit_robust_lines,
)
from signalloom.plans.models.regression import fit_power_law
from signalloom.plans.models.warning import fit_risk_model
from signalloom.plans.ring import LAST_WEEK_START
from signalloom.session import create_small_df
from tests.brute_force import area_under_roc, min_mean_abs_error, min_kmeans_inertia
from tests.comparing import assert_same_rows, run_sql

SPLIT_NS = to_ns(LAST_WEEK_START)
RATE_CASES = get_sql_path(JOBS["event_rate_model"], "event_rate_cases").read_text()
FAULT_CASES = get_sql_path(
    JOBS["fault_early_warning"], "fault_warning_cases"
).read_text()


def query_complete_vectors(condition: str, length: int, archive_dir: str):
    query = f"""SELECT * FROM vector_samples WHERE {condition} AND len(reading) = {length}
        AND len(list_filter(reading, lambda element: isfinite(element))) = {length}"""
    return run_sql(query, archive_dir).to_pandas()


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(*[st.integers(-5, 5) | st.integers(-(10**6), 10**6)] * 2),
        min_size=2,
        max_size=15,
    )
)
def test_single_shard_fit_minimizes_absolute_error(points):
    x, y = np.array([*points, (-6, 0), (6, 0)], float).T
    assert (
        fit_least_absolute_line(x, y)[2] / len(x)
        <= min_mean_abs_error(x, y) * (1 + 1e-5) + 1e-9
    )


@pytest.mark.parametrize("shard_points", [40, 1000])
def test_calibration_is_robust_to_outliers_for_any_shard_size(
    spark, any_size, shard_points
):
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 10, 120)
    y_by_device = {
        "noisy": 3 + 2 * x + rng.laplace(0, 0.1, 120) + 500 * (np.arange(120) == 7),
        "exact": 1 - x,
    }
    rows = [
        (name, step, x[step], y[step])
        for name, y in y_by_device.items()
        for step in range(120)
    ]
    rows += [("stuck", step, 1.0, float(step)) for step in range(20)] + [
        ("few", 0, 1.0, 1.0),
        ("few", 1, 2.0, 2.0),
    ]
    points_df = create_small_df(
        spark, rows, "device STRING, ts_ns BIGINT, x DOUBLE, y DOUBLE"
    )

    fits = fit_robust_lines(
        Series.of(points_df, ["device"]), 10, shard_points
    ).collect()
    assert {fit.device for fit in fits} == set(y_by_device)
    for fit in fits:
        y = y_by_device[fit.device]
        assert fit.mean_abs_error == pytest.approx(
            np.abs(y - fit.intercept - fit.slope * x).mean(), abs=1e-9
        )
        assert (
            fit.mean_abs_error
            <= (1 + MAX_EXCESS_ERROR) * min_mean_abs_error(x, y) + 1e-9
        )


def test_every_device_with_enough_points_is_calibrated(spark, odd_dir):
    query = (
        "SELECT * FROM device_samples WHERE measured IS NOT NULL AND drive IS NOT NULL"
    )
    samples_by_device = dict(
        iter(run_sql(query, odd_dir).to_pandas().groupby(list(DEVICE_KEYS)))
    )
    fits = JOBS["device_response_fit"](spark, odd_dir).collect()
    assert fits and {fit[:2] for fit in fits} == {
        device for device, pdf in samples_by_device.items() if len(pdf) >= 10
    }
    for fit in fits:
        x, y = samples_by_device[fit[:2]][["measured", "drive"]].to_numpy().T
        assert (fit.n_points, fit.mean_abs_error) == (
            len(x),
            pytest.approx(min_mean_abs_error(x, y), rel=1e-5),
        )


def test_profile_cluster_inertia_is_close_to_best_kmeans_restart(spark, sample_dir):
    profiles_pdf = query_complete_vectors(
        "variable_name LIKE '%:PROFILE' AND list_sum(reading) > 0", 32, sample_dir
    )
    clusters_pdf = (
        JOBS["profile_shape_clusters"](spark, sample_dir).toArrow().to_pandas()
    )
    joined_pdf = profiles_pdf.merge(clusters_pdf, on=list(SAMPLE_KEYS))
    points = (
        np.stack(joined_pdf["reading"])
        / joined_pdf["reading"].map(np.sum).to_numpy()[:, None]
    )
    centroids = np.array(
        [
            points[joined_pdf["cluster_no"] == cluster_no].mean(axis=0)
            for cluster_no in range(4)
        ]
    )
    distances = np.linalg.norm(points - centroids[joined_pdf["cluster_no"]], axis=1)

    assert len(joined_pdf) == len(profiles_pdf) == len(clusters_pdf)
    assert joined_pdf["distance"].to_numpy() == pytest.approx(distances)
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        == joined_pdf["cluster_no"]
    ).all()
    assert (joined_pdf["distance"] ** 2).sum() <= 1.05 * min_kmeans_inertia(points, 4)


@pytest.mark.parametrize(
    "levels", [[1.0], [0.0, 1.0, 2.0], [0.0, 1e-3, 1.0, 1e3, 1e3 + 1]]
)
def test_cluster_count_is_min_of_k_and_distinct_vectors(spark, levels):
    df = create_small_df(
        spark,
        [(level, [level, 1.0]) for level in levels * 5],
        "level DOUBLE, shape ARRAY<DOUBLE>",
    )
    assignments = {
        (row.level, row.cluster_no)
        for row in shapes.cluster_vectors(df, "shape", 4).collect()
    }
    assert len(assignments) == len(levels)
    assert {cluster_no for _, cluster_no in assignments} == set(
        range(min(len(levels), 4))
    )


def test_slot_pattern_components_match_leading_eigenvectors(spark, sample_dir):
    charges_filter = "system_name = 'CTRL' AND variable_name = 'RING.SLOT:CHARGES'"
    charges = np.stack(
        query_complete_vectors(charges_filter, 48, sample_dir)["reading"]
    )
    variances, eigenvectors = np.linalg.eigh(np.cov(charges.T))
    actual_pdf = (
        JOBS["slot_pattern_components"](spark, sample_dir)
        .toArrow()
        .to_pandas()
        .sort_values("pos")
    )
    assert len(actual_pdf) == 3 * 48
    for component_no, component_pdf in actual_pdf.groupby("component_no"):
        loadings = component_pdf["loading"].to_numpy()
        eigenvector = eigenvectors[:, -component_no]
        assert loadings * np.sign(loadings @ eigenvector) == pytest.approx(
            eigenvector, abs=1e-6
        )
        assert component_pdf["mean_charge"].to_numpy() == pytest.approx(
            charges.mean(axis=0)
        )
        assert component_pdf["component_variance"].to_numpy() == pytest.approx(
            variances[-component_no]
        )
        assert component_pdf["variance_share"].to_numpy() == pytest.approx(
            variances[-component_no] / variances.sum()
        )


@pytest.mark.parametrize("levels", [[1.0, 2.0, 3.0], [0.1] * 9])
def test_pca_is_empty_for_too_few_or_identical_vectors(spark, levels):
    vectors_df = create_small_df(
        spark, [[[level] * 4] for level in levels], "reading ARRAY<DOUBLE>"
    )
    assert shapes.compute_principal_components(vectors_df, "reading", 3).isEmpty()


def test_power_law_fit_requires_min_cases_and_handles_constant_feature(spark):
    train_df = create_small_df(
        spark,
        [(x, 7.0, 3 * x**2) for x in np.arange(1.0, 11.0)],
        "x DOUBLE, fixed DOUBLE, y DOUBLE",
    )
    assert fit_power_law(train_df, ["x", "fixed"], "y", min_cases=11) is None
    predictions = train_df.select(
        "y", fit_power_law(train_df, ["x", "fixed"], "y", min_cases=10)
    ).collect()
    assert all(prediction == pytest.approx(y) for y, prediction in predictions)


@pytest.mark.parametrize("archive", ["sample_dir", "odd_dir"])
def test_event_rate_holdout_error_meets_least_squares_baseline(spark, request, archive):
    archive_dir = request.getfixturevalue(archive)
    feature_cols = ["charge_a", "charge_b", "focus"]
    actual = JOBS["event_rate_model"](spark, archive_dir).toArrow()
    expected = run_sql(f"{RATE_CASES} AND ts_ns >= {SPLIT_NS}", archive_dir)
    assert_same_rows(actual.drop_columns("predicted_rate"), expected)

    train_pdf = run_sql(f"{RATE_CASES} AND ts_ns < {SPLIT_NS}", archive_dir).to_pandas()
    holdout_pdf = actual.to_pandas()
    weights = np.linalg.lstsq(
        np.log(train_pdf[feature_cols]).assign(one=1), np.log(train_pdf["rate"])
    )[0]
    baseline_errors = np.log(holdout_pdf[feature_cols]).assign(
        one=1
    ) @ weights - np.log(holdout_pdf["rate"])
    errors = np.log(holdout_pdf["predicted_rate"] / holdout_pdf["rate"])
    assert np.linalg.norm(errors) <= 1.01 * np.linalg.norm(baseline_errors)


@pytest.mark.parametrize("archive", ["sample_dir", "odd_dir"])
def test_fault_warning_holdout_auc_meets_excess_temperature_baseline(
    spark, request, archive
):
    archive_dir = request.getfixturevalue(archive)
    join_keys = [*DEVICE_KEYS, "ts_ns"]
    actual = JOBS["fault_early_warning"](spark, archive_dir).toArrow()
    expected = run_sql(f"{FAULT_CASES} AND ts_ns >= {SPLIT_NS}", archive_dir)
    assert_same_rows(actual.drop_columns("risk"), expected.drop_columns("baseline"))

    scored_pdf = actual.to_pandas().merge(
        expected.to_pandas(), on=[*join_keys, "faulted"]
    )
    risk, baseline, faulted = (
        scored_pdf[name].to_numpy() for name in ("risk", "baseline", "faulted")
    )
    assert 0 <= risk.min() < risk.max() <= 1
    assert area_under_roc(risk, faulted) >= area_under_roc(baseline, faulted) - 0.01


@pytest.mark.parametrize("shuffled", [False, True])
def test_risk_model_is_predictive_unless_labels_are_shuffled(spark, shuffled):
    rng = np.random.default_rng(4)
    excess, rise = rng.normal(size=(2, 4000))
    faulted = rise - excess + rng.normal(0, 0.3, 4000) > 1.5
    labels = rng.permutation(faulted) if shuffled else faulted
    rows = zip(
        range(4000), excess, rise, rng.integers(10**12, size=4000), labels, strict=True
    )
    df = create_small_df(
        spark,
        rows,
        "number INT, excess DOUBLE, rise DOUBLE, pause_ns BIGINT, faulted BOOLEAN",
    )

    holdout_df = (
        df.where("number >= 3000")
        .orderBy("number")
        .select(fit_risk_model(df.where("number < 3000")))
    )
    risk = holdout_df.toArrow()[0].to_numpy()
    y_true = faulted[3000:]
    is_predictive = (
        area_under_roc(risk, y_true) > 0.95
        and risk[y_true].mean() > 5 * risk[~y_true].mean()
    )
    assert is_predictive != shuffled
