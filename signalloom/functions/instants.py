"""Timestamps as integer nanoseconds since the Unix epoch (UTC).

Spark timestamps only have microsecond precision, so all comparisons and bin arithmetic use
BIGINT. Nothing here depends on the system or session time zone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract,
    rpad,
    substring,
    timestamp_micros,
    unix_date,
    when,
)

MICROSECOND = 1_000
SECOND = 1_000_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MIN_TS_NS = -(2**63)
MAX_TS_NS = 2**63 - 1

Instant = int | str | dt.datetime | np.datetime64
Duration = int | str | dt.timedelta

_DIGITS_PATTERN = r"\A[0-9]+\z"
_DATE_TIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(?:\.([0-9]{1,9}))?(?:Z|([+-](?:[01][0-9]|2[0-3]):[0-5][0-9]))?\z"
)


def to_ns(instant: Instant) -> int:
    """Convert an integer, string or timestamp to epoch nanoseconds. Naive timestamps are treated as UTC."""
    if isinstance(instant, bool) or not isinstance(instant, Instant | np.integer):
        raise TypeError(
            f"an instant is nanoseconds, text or a timestamp, not {instant!r}"
        )
    if isinstance(instant, int | np.integer) or (
        isinstance(instant, str) and instant.isdecimal()
    ):
        return int(instant)
    timestamp = pd.Timestamp(instant)
    if timestamp is pd.NaT:
        raise ValueError(f"{instant!r} is not an instant")
    return timestamp.as_unit("ns").value


def duration_ns(duration: Duration) -> int:
    """Convert a positive duration (an integer, a string such as ``'5min'``, or a timedelta) to nanoseconds."""
    delta = pd.Timedelta(duration)
    if delta is pd.NaT or delta <= pd.Timedelta(0):
        raise ValueError(f"a duration must be positive, not {duration!r}")
    return delta.as_unit("ns").value


@dataclass(frozen=True)
class TimeWindow:
    """A time range from ``first_ns`` to ``last_ns``, inclusive."""

    first_ns: int
    last_ns: int

    @classmethod
    def between(
        cls, start: Instant | None, end: Instant | None, *, end_included: bool = True
    ) -> TimeWindow:
        """Build a window from two bounds, where None means unbounded. Raise ValueError unless start is before end."""
        start_ns = MIN_TS_NS + 1 if start is None else to_ns(start)
        end_ns = MAX_TS_NS if end is None else to_ns(end)
        if start_ns >= end_ns:
            raise ValueError(
                f"the window's start {start!r} is not before its end {end!r}"
            )
        return cls(start_ns, end_ns if end_included else end_ns - 1)

    @property
    def origin_ns(self) -> int:
        """The origin for binning: the window start, or the Unix epoch if the start is unbounded."""
        return 0 if self.first_ns <= MIN_TS_NS + 1 else self.first_ns

    def holds(self, column: str = "ts_ns") -> Column:
        """Return a range predicate with literal bounds, which Spark can push down to the Parquet scan."""
        return col(column).between(self.first_ns, self.last_ns)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers exactly, rounding towards negative infinity."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "long"
    )


def bin_index(ts: Column, width_ns: int, origin: Column | int = 0) -> Column:
    """Return the index of the bin containing ``ts``, counted from ``origin``. Bins are left-closed."""
    return floor_div(ts - origin, width_ns)


def bin_start(ts: Column, width_ns: int, origin: Column | int = 0) -> Column:
    """Return the start of the bin containing ``ts``."""
    return ts - pmod(ts - origin, lit(width_ns))


def bin_centre(ts: Column, width_ns: int, origin: Column | int = 0) -> Column:
    """Return the midpoint of the bin containing ``ts``."""
    return bin_start(ts, width_ns, origin) + width_ns // 2


def utc_timestamp(ts: Column) -> Column:
    """Convert epoch nanoseconds to a Spark timestamp, rounding down to microseconds."""
    return timestamp_micros(floor_div(ts, MICROSECOND))


def utc_date(ts: Column) -> Column:
    """Convert epoch nanoseconds to a UTC date."""
    return date_from_unix_date(floor_div(ts, DAY).cast("int"))


def parse_instant(text: Column) -> Column:
    """Parse a string to exact epoch nanoseconds, or null if it is invalid or overflows 64 bits.

    Accepts plain digits (nanoseconds) or ``YYYY-MM-DD HH:MM:SS`` with a space or ``T`` separator,
    up to nine fractional digits and an optional ``Z`` or ``+HH:MM`` / ``-HH:MM``. Never raises.
    """

    def parse_two_digits(source: Column, position: int) -> Column:
        return substring(source, position, 2).try_cast("long")

    offset = regexp_extract(text, _DATE_TIME_PATTERN, 2)
    offset_minutes = (
        parse_two_digits(offset, 2) * 60 + parse_two_digits(offset, 5)
    ) * when(offset.startswith("-"), -1).otherwise(1)
    days = unix_date(substring(text, 1, 10).try_cast("date")).cast("long")
    minutes = (
        (days * 24 + parse_two_digits(text, 12)) * 60
        + parse_two_digits(text, 15)
        - coalesce(offset_minutes, lit(0))
    )
    seconds = (minutes * 60 + parse_two_digits(text, 18)).cast("decimal(20,0)")
    fraction_ns = rpad(regexp_extract(text, _DATE_TIME_PATTERN, 1), 9, "0").try_cast(
        "long"
    )
    return when(text.rlike(_DIGITS_PATTERN), text.try_cast("long")).when(
        text.rlike(_DATE_TIME_PATTERN),
        (seconds * SECOND + fraction_ns).try_cast("long"),
    )
