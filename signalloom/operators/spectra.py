"""Dominant frequency detection for vectors of any length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

PEAK_SCHEMA = "n_points INT, mean_level DOUBLE, peak_line INT, peak_frequency DOUBLE, peak_amplitude DOUBLE"
# Frequency bins this close to the maximum amplitude count as ties, so rounding error can't decide the peak.
PEAK_TIE_RATIO = 0.999999
POINTS_PER_TRANSFORM = 1 << 20


def find_spectrum_peaks(df: DataFrame, column: str = "reading") -> DataFrame:
    """Replace a vector column with the peak of its discrete Fourier transform. Ties go to the lowest frequency.

    Each vector is centred on ``mean_level``, the mean of its finite elements, and non-finite elements are set to 0.
    ``peak_frequency`` is in cycles per point, and ``peak_amplitude`` is the amplitude of the corresponding sine wave.
    A vector with fewer than two distinct finite values has no peak and yields nulls. No shuffle is required.
    """

    def find_peaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch[column]).fill_null(0).to_numpy()
            for length in np.unique(lengths).tolist():
                row_indices = np.flatnonzero(lengths == length)
                chunk_size = POINTS_PER_TRANSFORM // (length + 1) + 1
                for start in range(0, len(row_indices), chunk_size):
                    yield _with_peaks(
                        batch.take(row_indices[start : start + chunk_size]),
                        column,
                        length,
                    )

    return df.mapInArrow(
        find_peaks,
        StructType([*df.drop(column).schema, *StructType.fromDDL(PEAK_SCHEMA)]),
    )


def _with_peaks(batch: pa.RecordBatch, column: str, length: int) -> pa.RecordBatch:
    points = (
        batch[column]
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(batch), length)
    )
    is_finite = np.isfinite(points)
    has_peak = points.min(axis=1, where=is_finite, initial=np.inf) < points.max(
        axis=1, where=is_finite, initial=-np.inf
    )
    means = np.zeros(len(batch))
    peak_bins = np.zeros(len(batch), np.int32)
    peak_amplitudes = np.zeros(len(batch))
    if has_peak.any():
        means[has_peak] = points[has_peak].mean(axis=1, where=is_finite[has_peak])
        coefficients = np.fft.rfft(np.where(is_finite, points - means[:, None], 0))[
            :, 1:
        ]
        amplitudes = (
            np.abs(coefficients)
            * np.where(2 * np.arange(1, length // 2 + 1) == length, 1, 2)
            / length
        )
        peak_bins[:] = (
            amplitudes >= PEAK_TIE_RATIO * amplitudes.max(axis=1, keepdims=True)
        ).argmax(axis=1) + 1
        peak_amplitudes = amplitudes[np.arange(len(batch)), peak_bins - 1]
    frequencies = peak_bins / max(1, length)
    peak_columns = {
        "mean_level": means,
        "peak_line": peak_bins,
        "peak_frequency": frequencies,
        "peak_amplitude": peak_amplitudes,
    }
    result = batch.drop_columns(column).append_column(
        "n_points", np.full(len(batch), length, np.int32)
    )
    for name, values in peak_columns.items():
        result = result.append_column(name, pa.array(values, mask=~has_peak))
    return result
