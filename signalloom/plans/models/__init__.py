"""Models fitted to signals: lifetimes, calibrations, shape clusters, event rates and fault risks."""
