"""Helpers for signal names (``device:FIELD``) and LIKE pattern matching.

Patterns match the whole name: ``%`` matches any string, ``_`` matches one character, and a backslash
escapes the next character. Matching is case- and whitespace-sensitive.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Sequence
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    left,
    length,
    like,
    lit,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
    when,
)

# Spark's LIKE fails on a backslash before an ordinary character or at the end of the pattern.
# Replacing each match by its groups 1, 2, 3, 3 drops the former and escapes the latter.
_ESCAPE_PATTERN = r"(?s)(\\[%_\\])|\\(.)|(\\)"
_TOKEN_PATTERN = re.compile(r"\\.|.", re.DOTALL)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name."""
    return expr(quoted(name))


def reserve_unique_name(used_names: set[str], *candidates: str) -> str:
    """Return the first candidate not in ``used_names`` (ignoring case), or the last one with a numeric suffix.

    The result is added to ``used_names``, which stores names in lower case.
    """
    suffixed = (f"{candidates[-1]}#{suffix}" for suffix in count(2))
    name = next(
        candidate
        for candidate in chain(candidates, suffixed)
        if candidate.lower() not in used_names
    )
    used_names.add(name.lower())
    return name


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if empty. Builds a balanced tree to limit expression depth."""
    level = list(conditions) or [lit(False)]
    while len(level) > 1:
        level = [
            *map(operator.or_, level[::2], level[1::2]),
            *level[len(level) // 2 * 2 :],
        ]
    return level[0]


def join_name_parts(*parts: Column) -> Column:
    """Concatenate the parts with colons, returning null if any part is null."""
    first, *rest = parts
    return concat(first, *(column for part in rest for column in (lit(":"), part)))


def extract_field(name: Column) -> Column:
    """Return the substring after the last colon, or null if there is no colon."""
    return when(name.contains(":"), substring_index(name, ":", -1))


def extract_device(name: Column) -> Column:
    """Return the substring before the last colon, or null if there is no colon."""
    return left(name, length(name) - length(extract_field(name)) - 1)


def validate_patterns(
    patterns: str | Sequence[str], *, allow_single: bool = False
) -> list[str]:
    """Validate and return a non-empty list of pattern strings. ``allow_single`` also accepts a single string."""
    if allow_single and isinstance(patterns, str):
        return [patterns]
    if not isinstance(patterns, list | tuple) or not all(
        isinstance(pattern, str) for pattern in patterns
    ):
        raise TypeError(f"patterns must be a list of texts, not {patterns!r}")
    if not patterns:
        raise ValueError("the list of patterns is empty")
    return list(patterns)


def exactly(name: str) -> str:
    """Escape a name to produce a pattern that matches only that name."""
    return re.sub(r"[%_\\]", r"\\\g<0>", name)


def matches(text: Column, pattern: str | Column) -> Column:
    """Check whether ``text`` matches a pattern given as a string or a column."""
    if isinstance(pattern, str):
        return text.like(re.sub(_ESCAPE_PATTERN, r"\1\2\3\3", pattern))
    return like(text, regexp_replace(pattern, _ESCAPE_PATTERN, "$1$2$3$3"))


def matches_any(text: Column, patterns: Sequence[str]) -> Column:
    """Check whether ``text`` matches any pattern, using a predicate that allows Parquet row group skipping.

    A single inner wildcard prevents predicate pushdown for a list of LIKEs, so a weaker filter that
    Spark can push down is built from the patterns' literal segments. This filter also avoids
    evaluating the regex behind such a LIKE for most rows.
    """
    prefilters = {
        pattern: _build_pushdown_filter(text, pattern) for pattern in patterns
    }
    exact_filter = any_of(
        prefilter & matches(text, pattern) for pattern, prefilter in prefilters.items()
    )
    # Without the coalesce, Spark would merge the two predicates into one that it can't push down.
    return any_of(prefilters.values()) & coalesce(exact_filter, lit(False))


def extract_pattern_literals(pattern: Column) -> Column:
    """Extract the literal segments between a pattern's wildcards. A matching name contains all of them."""
    literals = regexp_extract_all(pattern, lit(r"(?s)(?:[^%_\\]++|\\.?)++"), 0)
    return transform(
        literals, lambda literal: regexp_replace(literal, r"(?s)\\(.)", "$1")
    )


def _build_pushdown_filter(text: Column, pattern: str) -> Column:
    literals = [""]
    for token in _TOKEN_PATTERN.findall(pattern):
        if token in ("%", "_"):
            literals.append("")
        else:
            literals[-1] += token[-1]
    if len(literals) == 1:
        return text == literals[0]
    if literals[0] and literals[-1]:
        return text.startswith(literals[0]) & text.endswith(literals[-1])
    if literals[0] or literals[-1]:
        return (
            text.startswith(literals[0]) if literals[0] else text.endswith(literals[-1])
        )
    return text.contains(max(literals, key=len))
