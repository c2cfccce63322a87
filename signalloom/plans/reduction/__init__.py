"""Signal downsampling and smoothing: decimation, binned means, resampling, roll-ups and compression."""
