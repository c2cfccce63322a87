"""Signalloom: extract, align, reduce and store archives of time-stamped signals with PySpark."""

import sys

from pyspark import cloudpickle

from signalloom.functions.names import exactly
from signalloom.operators.fill import (
    backward_fill,
    forward_fill,
    interpolate,
    union_forward_fill,
)
from signalloom.operators.resample import (
    decimate,
    decimate_instants,
    onto_grid,
    subsample,
)
from signalloom.operators.reshape import pivot
from signalloom.operators.series import Series
from signalloom.plans.alignment.merge import merge_devices, merge_runs, merge_window
from signalloom.plans.catalog.lookup import Matching, find_group, search_catalog
from signalloom.plans.extraction.periods import (
    groups_between_modes,
    groups_by_run,
    rows_by_run,
)
from signalloom.plans.extraction.requests import serve_requests
from signalloom.plans.extraction.scans import scan_entities, scan_signals
from signalloom.plans.extraction.wide import (
    group_layout,
    last_values,
    mode_window_table,
    run_table,
    wide_table,
)
from signalloom.plans.runs.records import describe_run, recent_runs
from signalloom.plans.storage.reading_store import ReadingStore
from signalloom.plans.storage.run_store import RunStore
from signalloom.session import local_session
from signalloom.sources.archive import Archive, Field, Signal, usable

# Pickle the few executor-side Python helpers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Archive",
    "Field",
    "Matching",
    "ReadingStore",
    "RunStore",
    "Series",
    "Signal",
    "backward_fill",
    "decimate",
    "decimate_instants",
    "describe_run",
    "exactly",
    "find_group",
    "forward_fill",
    "group_layout",
    "groups_between_modes",
    "groups_by_run",
    "interpolate",
    "last_values",
    "local_session",
    "merge_devices",
    "merge_runs",
    "merge_window",
    "mode_window_table",
    "onto_grid",
    "pivot",
    "recent_runs",
    "rows_by_run",
    "run_table",
    "scan_entities",
    "scan_signals",
    "search_catalog",
    "serve_requests",
    "subsample",
    "union_forward_fill",
    "usable",
    "wide_table",
]
