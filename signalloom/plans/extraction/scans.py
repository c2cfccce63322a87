"""Scans of raw rows by name pattern or entity keys. These only filter, with no cleaning or shuffle."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_element_at

from signalloom.functions.instants import Instant, TimeWindow
from signalloom.functions.names import (
    any_of,
    join_name_parts,
    matches,
    matches_any,
    validate_patterns,
)
from signalloom.operators.hooks import Transform, apply_transforms
from signalloom.sources.archive import DEFAULT_SYSTEM, Archive


def scan_signals(
    archive: Archive,
    patterns: Sequence[str],
    start: Instant,
    end: Instant,
    *,
    system: str = DEFAULT_SYSTEM,
    value_type: str = "scalar",
    transforms: Sequence[Transform] = (),
) -> DataFrame:
    """Return the rows of one system and value type whose name matches any pattern. Time bounds are inclusive.

    Names need not be in the catalog. ``transforms`` are applied in order after filtering.
    """
    name_filter = matches_any(col("variable_name"), validate_patterns(patterns))
    return apply_transforms(
        archive.raw(value_type).where(
            _build_scan_filter(system, start, end) & name_filter
        ),
        transforms,
    )


def scan_entities(
    archive: Archive,
    selectors: Sequence[Mapping[str, str]],
    start: Instant,
    end: Instant,
    *,
    system: str = DEFAULT_SYSTEM,
    exact: bool = False,
    transforms: Sequence[Transform] = (),
) -> DataFrame:
    """Return the entity records of one system that match any selector. Time bounds are inclusive.

    A selector maps keys to patterns, or to literal values if ``exact`` is set. All of its entries must match.
    """
    if not isinstance(selectors, list | tuple) or not all(map(_is_selector, selectors)):
        raise TypeError(
            f"selectors must be a list of non-empty maps from key to text, not {selectors!r}"
        )
    if not selectors:
        raise ValueError("the list of selectors is empty")
    match_fn = operator.eq if exact else matches
    entity_filter = any_of(
        reduce(
            operator.and_,
            (match_fn(entity_key(key), expected) for key, expected in selector.items()),
        )
        for selector in selectors
    )
    return apply_transforms(
        archive.table("entity_records").where(
            _build_scan_filter(system, start, end) & entity_filter
        ),
        transforms,
    )


def entity_key(key: str) -> Column:
    """Return the value of an entity key, or null if the key is missing."""
    return try_element_at("entity_keys", lit(key))


def with_entity_names(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Concatenate the values of ``keys`` into ``variable_name``, so that records can be treated as signals."""
    return records.withColumn("variable_name", join_name_parts(*map(entity_key, keys)))


def _build_scan_filter(system: str, start: Instant, end: Instant) -> Column:
    return TimeWindow.between(start, end).holds() & (col("system_name") == system)


def _is_selector(selector: object) -> bool:
    return (
        isinstance(selector, Mapping)
        and len(selector) > 0
        and all(isinstance(item, str) for item in (*selector, *selector.values()))
    )
