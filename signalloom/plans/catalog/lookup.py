"""Look up signals by pattern or by group."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from signalloom.functions.names import (
    reserve_unique_name,
    matches_any,
    validate_patterns,
)
from signalloom.operators.ranking import number_rows
from signalloom.operators.reshape import collect_pivot_columns
from signalloom.operators.skew import join_lookup
from signalloom.sources.archive import VALUE_TYPES, Archive, Layout, Signal

logger = logging.getLogger(__name__)

# Non-signal columns in wide tables.
RESERVED_COLUMNS = (
    "ts_ns",
    "ts_utc",
    "system_name",
    "variable_name",
    "logged_at",
    "run_no",
    "event_flag",
)


@dataclass(frozen=True)
class Matching:
    """A catalog filter for signals that match any pattern, restricted by value type and optionally by system."""

    patterns: Sequence[str]
    value_types: Sequence[str] = VALUE_TYPES
    system: str | None = None


Selection = str | Sequence[str] | Matching | Layout
"""Signals for a wide table: patterns to look up in the catalog, or an explicit layout."""


def find_catalog_entries(archive: Archive, patterns: str | Sequence[str]) -> DataFrame:
    """Return the catalog entries, across all systems, whose name matches any of the given patterns."""
    patterns = validate_patterns(patterns, allow_single=True)
    return archive.table("signal_catalog").where(
        matches_any(col("variable_name"), patterns)
    )


def search_catalog(archive: Archive, patterns: str | Sequence[str]) -> DataFrame:
    """Return one row per matching signal with its unit and description, numbered by name and system in ``sort_no``."""
    matches = find_catalog_entries(archive, patterns).select(
        "variable_name", "system_name", "unit", "description"
    )
    return number_rows(matches, ["variable_name", "system_name"], "sort_no")


def resolve_selection(
    archive: Archive, selection: Selection, beside: Layout | None = None
) -> Layout:
    """Resolve a selection to a layout. Pattern matches exclude signals already in the ``beside`` layout."""
    if isinstance(selection, Mapping):
        return selection
    criteria = selection if isinstance(selection, Matching) else Matching(selection)
    entries = find_catalog_entries(archive, criteria.patterns).where(
        col("value_type").isin(list(criteria.value_types))
    )
    if criteria.system is not None:
        entries = entries.where(col("system_name") == criteria.system)
    return build_layout(entries, beside)


def build_layout(entries: DataFrame, beside: Layout | None = None) -> dict[str, Signal]:
    """Build a layout with one column per catalog entry not in ``beside``, named and sorted by signal name.

    The entries are collected to the driver because they define a schema. If a name is already in use,
    by another system or with different casing, ``@<system>`` is appended.
    """
    beside = beside or {}
    used_names = {name.lower() for name in (*RESERVED_COLUMNS, *beside)}
    existing_signals = set(beside.values())
    catalog_rows = sorted(
        collect_pivot_columns(
            entries.select("variable_name", "system_name", "value_type")
        )
    )
    signals = (
        Signal(name, value_type, system) for name, system, value_type in catalog_rows
    )
    return {
        reserve_unique_name(
            used_names, signal.name, f"{signal.name}@{signal.system}"
        ): signal
        for signal in signals
        if signal not in existing_signals
    }


def resolve_catalog_systems(
    archive: Archive, layout: Mapping[str, Signal]
) -> dict[str, Signal]:
    """Return the layout with each signal's system looked up in the catalog by exact name.

    If several systems match, the first in sort order is used. An uncatalogued signal gets no system
    and therefore matches no rows.
    """
    names = [signal.name for signal in layout.values()]
    entries = archive.table("signal_catalog").where(col("variable_name").isin(names))
    system_by_name = dict(
        entries.groupBy("variable_name").agg(F.min("system_name")).collect()
    )
    return {
        column: replace(signal, system=system_by_name.get(signal.name))
        for column, signal in layout.items()
    }


def get_selected_members(archive: Archive) -> DataFrame:
    """Return the distinct ``group_id`` and ``variable_name`` pairs whose association is ``selected``."""
    members = archive.table("group_members").where(col("association") == "selected")
    return members.select("group_id", "variable_name").distinct()


def get_group_entries(archive: Archive, groups: DataFrame | None = None) -> DataFrame:
    """Return one row per member and per setting of the given groups (all groups by default)."""
    groups = archive.table("signal_groups") if groups is None else groups
    entry = explode("group_props").alias("entry_name", "entry_value")
    settings = groups.select(
        "group_id", "group_name", lit("setting").alias("kind"), entry
    )
    members = _join_group_members(archive, groups)
    return settings.union(
        members.select(
            "group_id", "group_name", lit("member"), "variable_name", lit(None)
        )
    )


def find_group(archive: Archive, name: str) -> DataFrame:
    """Return the members and settings of the group with this exact name, or raise ``LookupError``."""
    group = archive.table("signal_groups").where(col("group_name") == name)
    if group.isEmpty():
        raise LookupError(f"there is no group named {name!r}")
    return get_group_entries(archive, group)


def get_group_signals(
    archive: Archive, names: Iterable[str] | None = None
) -> DataFrame:
    """Join the members of the named groups (all groups by default) to their catalog entries.

    Logs a warning for unknown group names.
    """
    groups = archive.table("signal_groups")
    if names is not None:
        requested = {names} if isinstance(names, str) else set(names)
        groups = groups.where(col("group_name").isin(sorted(requested)))
        if unknown := requested - {
            name for (name,) in groups.select("group_name").distinct().collect()
        }:
            logger.warning("there are no groups named %s", sorted(unknown))
    catalog = archive.table("signal_catalog").select(
        "variable_name", "system_name", "value_type"
    )
    return join_lookup(_join_group_members(archive, groups), catalog, ["variable_name"])


def get_distinct_group_signals(archive: Archive, names: Sequence[str]) -> DataFrame:
    """Return the distinct catalog entries selected by any of the named groups."""
    return get_group_signals(archive, names).drop("group_id", "group_name").distinct()


def _join_group_members(archive: Archive, groups: DataFrame) -> DataFrame:
    """Return the selected members of these groups with ``group_name``. Membership may be heavily skewed to one group."""
    return join_lookup(
        get_selected_members(archive),
        groups.select("group_id", "group_name"),
        ["group_id"],
    )
