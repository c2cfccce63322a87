"""Reshape readings between long format and wide tables with one column per signal."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    first,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    raise_error,
    sort_array,
    struct,
    when,
)

from signalloom.functions.instants import utc_timestamp
from signalloom.functions.names import (
    extract_device,
    reserve_unique_name,
    named,
    quoted,
)
from signalloom.functions.readings import (
    SIGNAL_KEYS,
    first_logged_per_column,
    unwrap_vector,
)
from signalloom.session import get_max_columns, create_small_df
from signalloom.sources.archive import Signal, to_sparse_columns, union_by_name

FEW_COLUMNS = 32


def with_device(df: DataFrame) -> DataFrame:
    """Add ``device``, the part of ``variable_name`` before its last colon."""
    return df.withColumn("device", extract_device(col("variable_name")))


def with_utc(df: DataFrame) -> DataFrame:
    """Add ``ts_utc``, a timestamp for display and plotting, right after the exact ``ts_ns``."""
    columns = [named(name) for name in df.columns]
    columns.insert(
        df.columns.index("ts_ns") + 1, utc_timestamp(col("ts_ns")).alias("ts_utc")
    )
    return df.select(*columns)


def align(
    sparse_df: DataFrame, columns: Collection[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Merge rows that populate one column each into one row per key and timestamp, deduplicating per column."""
    first_values = [
        value.alias(name) for name, value in first_logged_per_column(columns).items()
    ]
    # Strings and vectors use sort-based aggregation, which is fastest with the timestamp as the leading key.
    return (
        sparse_df.groupBy("ts_ns", *keys)
        .agg(*first_values)
        .select(*keys, "ts_ns", *map(named, columns))
    )


def pivot_signals(
    readings: Mapping[str, DataFrame],
    layout: Mapping[str, Signal],
    keys: Sequence[str] = (),
    events: DataFrame | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Pivot to one row per key and timestamp, with one column per signal holding its first-logged reading.

    ``readings`` holds the signals' rows by value type. Each key and timestamp in ``events`` gets a row
    even if no signal has a reading there, and is marked in an additional ``event_flag`` column.

    If ``packed``, the signals of each value type share one map column, ``<value type>_samples``, from name
    to non-null reading. The output then scales with the number of readings rather than rows times signals.
    """
    index = ["ts_ns", *keys]
    if packed:
        dfs = [
            _first_by_label(df, value_type, layout.items(), "STRING", index)
            for value_type, df in readings.items()
        ]
        aggregates = {
            f"{value_type}_samples": _collect_map_by_label(
                col("_label"), col(value_type), ordered=True
            )
            for value_type in readings
        }
        columns = list(map(col, aggregates))
    elif len(layout) <= FEW_COLUMNS:
        dfs = [to_sparse_columns(readings, layout)] if layout else []
        aggregates, columns = first_logged_per_column(layout), list(map(named, layout))
    else:
        # With many columns, testing each row against all of them is the main cost. Label the rows instead.
        labels = assign_signal_labels(layout)
        dfs = [
            labelled_samples(df, value_type, labels, index)
            for value_type, df in readings.items()
        ]
        aggregates = {
            value_type: _collect_map_by_label(col("_label"), col(value_type))
            for value_type in readings
        }
        columns = [
            expr(f"`{signal.value_type}`[{labels[signal]}]").alias(name)
            for name, signal in layout.items()
        ]
    if events is not None:
        dfs.append(events.select(*index, lit(True).alias("event_flag")))
        aggregates["event_flag"] = count("event_flag") > 0
        columns.append(col("event_flag"))
    aggregated = (
        union_by_name(dfs)
        .groupBy(*index)
        .agg(*(value.alias(name) for name, value in aggregates.items()))
    )
    return aggregated.select(*keys, "ts_ns", *columns)


def pivot(
    df: DataFrame,
    names: Sequence[str] | None = None,
    *,
    index: Sequence[str] = ("ts_ns",),
    columns: str = "variable_name",
    values: str = "reading",
    on_duplicate: str = "error",
) -> DataFrame:
    """Pivot to one row per ``index`` and one column per name, sorted by name. Vectors become plain arrays.

    Duplicate rows for a cell fail the job, unless ``on_duplicate='first'``, which keeps the row with
    the earliest ``logged_at``. Passing ``names`` fixes the schema and saves a pass over the data.
    A name that differs from an earlier column only in case gets a numeric suffix, as in ``D:temp#2``.
    """
    if on_duplicate not in ("error", "first"):
        raise ValueError(
            f"on_duplicate must be 'error' or 'first', not {on_duplicate!r}"
        )
    pivot_col = named(columns)
    if names is None:
        names = [
            name
            for (name,) in collect_pivot_columns(
                df.select(pivot_col).dropna().distinct()
            )
        ]
    used_names = {name.lower() for name in index}
    aliases = {
        name: reserve_unique_name(used_names, name) for name in sorted(set(names))
    }
    value = unwrap_vector(named(values), df.schema[values].dataType)
    filtered = df.where(pivot_col.isin(list(aliases)))
    if not aliases:
        return filtered.select(*index)

    def first_value_where(condition: Column) -> Column:
        if on_duplicate == "first":
            return min_by(value, when(condition, col("logged_at")))
        return first(when(condition, value), ignorenulls=True)

    def aggregate_cells(
        group_keys: Sequence[str | Column], names_by_alias: Mapping[str, Column]
    ) -> DataFrame:
        aggregates = [
            first_value_where(pivot_col == name).alias(alias)
            for alias, name in names_by_alias.items()
        ]
        if on_duplicate == "first":
            return filtered.groupBy(*group_keys).agg(*aggregates)
        duplicate_name = coalesce(
            *(
                when(count_if(pivot_col == name) > 1, name)
                for name in names_by_alias.values()
            )
        )
        error_message = concat_ws(
            " ", lit("more than one row for"), "_repeated", lit("at"), *index
        )
        # Run the duplicate check in a filter so that column pruning can't remove it from the plan.
        is_unique = when(col("_repeated").isNull(), True).otherwise(
            raise_error(error_message)
        )
        return (
            filtered.groupBy(*group_keys)
            .agg(*aggregates, duplicate_name.alias("_repeated"))
            .where(is_unique)
            .drop("_repeated")
        )

    if len(aliases) <= FEW_COLUMNS:
        return aggregate_cells(
            index, {alias: lit(name) for name, alias in aliases.items()}
        )
    deduplicated = aggregate_cells([*index, pivot_col], {"_value": pivot_col})
    packed = deduplicated.groupBy(*index).agg(
        _collect_map_by_label(pivot_col, col("_value")).alias("_cells")
    )
    return packed.select(
        *index, *(col("_cells")[name].alias(alias) for name, alias in aliases.items())
    )


def unpivot_signals(
    df: DataFrame, layout: Mapping[str, Signal], keys: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per non-null cell, with the ``keys``, ``variable_name`` and ``<value type>_reading``."""
    dfs = []
    for value_type in dict.fromkeys(signal.value_type for signal in layout.values()):
        names = {
            column: signal.name
            for column, signal in layout.items()
            if signal.value_type == value_type
        }
        reading_col = f"{value_type}_reading"
        readings = expr(f"array({', '.join(map(quoted, names))})")
        exploded = df.select(
            *keys, posexplode(readings).alias("_label", reading_col)
        ).dropna(subset=reading_col)
        dfs.append(
            exploded.select(
                *keys,
                lit(list(names.values()))[col("_label")].alias("variable_name"),
                reading_col,
            )
        )
    base_schema = "variable_name STRING, scalar_reading DOUBLE, long_reading BIGINT, string_reading STRING"
    empty_df = create_small_df(
        df.sparkSession, [], f"{base_schema}, vector_reading ARRAY<DOUBLE>"
    )
    return union_by_name([df.select(*keys).limit(0), empty_df, *dfs])


def unpivot_packed_signals(
    df: DataFrame, layout: Mapping[str, Signal], keys: Sequence[str], suffix: str
) -> DataFrame:
    """Like :func:`unpivot_signals`, for signals packed into the map columns ``<value type>_<suffix>``."""
    dfs = [
        df.select(
            *keys,
            explode(f"{value_type}_{suffix}").alias(
                "variable_name", f"{value_type}_reading"
            ),
        )
        for value_type in dict.fromkeys(signal.value_type for signal in layout.values())
    ]
    long_df = union_by_name([unpivot_signals(df, {}, keys), *dfs])
    if aliases := [
        (name, signal.name) for name, signal in layout.items() if name != signal.name
    ]:
        lookup = create_small_df(
            df.sparkSession, aliases, "variable_name STRING, _signal STRING"
        )
        joined = long_df.join(broadcast(lookup), "variable_name", "left")
        return joined.withColumn(
            "variable_name", coalesce("_signal", "variable_name")
        ).select(long_df.columns)
    return long_df


def collect_pivot_columns(df: DataFrame) -> list[Row]:
    """Collect the rows that will become pivot columns. Raises if they exceed the session's column limit, if set."""
    limit = get_max_columns(df.sparkSession)
    if limit is None:
        return df.collect()
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"a wide table is set to hold at most {limit} signals; keep this selection in long form"
        )
    return rows


def value_counts(df: DataFrame, keys: Sequence[str] = SIGNAL_KEYS) -> DataFrame:
    """Return the distinct non-null readings per key, with the count and range of their distinct timestamps."""
    return (
        df.where(col("reading").isNotNull())
        .groupBy(*keys, "reading")
        .agg(
            count_distinct("ts_ns").alias("n_instants"),
            F.min("ts_ns").alias("first_ns"),
            F.max("ts_ns").alias("last_ns"),
        )
    )


def assign_signal_labels(layout: Mapping[str, Signal]) -> dict[Signal, int]:
    """Assign a zero-based integer label to each distinct signal in a layout."""
    return {
        signal: label for label, signal in enumerate(dict.fromkeys(layout.values()))
    }


def labelled_samples(
    df: DataFrame, value_type: str, labels: Mapping[Signal, int], index: Sequence[str]
) -> DataFrame:
    """Return the first-logged reading per index and ``_label``. Broadcasts at most one row per signal column."""
    return _first_by_label(
        df,
        value_type,
        ((label, signal) for signal, label in labels.items()),
        "INT",
        index,
    )


def _first_by_label(
    df: DataFrame,
    value_type: str,
    labels: Iterable[tuple[int | str, Signal]],
    label_type: str,
    index: Sequence[str],
) -> DataFrame:
    entries = [
        (signal.system, signal.name, label)
        for label, signal in labels
        if signal.value_type == value_type
    ]
    lookup = create_small_df(
        df.sparkSession,
        entries,
        f"system_name STRING, variable_name STRING, _label {label_type}",
    )
    grouped = df.join(broadcast(lookup), list(SIGNAL_KEYS)).groupBy(*index, "_label")
    return grouped.agg(min_by("reading", "logged_at").alias(value_type))


def _collect_map_by_label(
    label: Column, value: Column, *, ordered: bool = False
) -> Column:
    """Aggregate the non-null values into a map keyed by label. Labels must be unique within the group.

    A group therefore has at most one entry per column, and wide rows are shuffled without their null cells.
    """
    entries = collect_list(when(value.isNotNull(), struct(label, value)))
    return map_from_entries(sort_array(entries) if ordered else entries)
