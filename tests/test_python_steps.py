"""Tests that operators running Python on executors are independent of batch, chunk and slice boundaries."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from signalloom.operators import deadband
from signalloom.operators.series import Series
from tests.brute_force import apply_deadband
from tests.building import T, sort_rows, log, signal_row, collect_rows


def test_deadband_compression_matches_sequential_reference(spark, any_size):
    rng = np.random.default_rng(5)
    noise = 100 + rng.normal(0, 0.4, 500).cumsum()
    decay = 100 * 0.9997 ** np.arange(500)
    signals = {
        "LONG": np.r_[
            noise,
            decay,
            np.full(300, decay[-1]),
            rng.choice([0.0, 0.0, -1.0, 1.0], 200),
        ],
        "SHORT": np.array([100.0, 101.0, 101.5]),
    }
    rows = [
        signal_row(name, T + 999 * step, value)
        for name in signals
        for step, value in enumerate(signals[name])
    ]
    compressed_df = deadband.compress(Series.of_samples(log(spark, rows)), 0.01)
    assert collect_rows(
        compressed_df, "variable_name", "ts_ns", "reading", "n_covered"
    ) == sort_rows(
        (name, T + 999 * step, values[step], n_covered)
        for name, values in signals.items()
        for step, n_covered in apply_deadband(values, 0.01)
    )
