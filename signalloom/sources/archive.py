"""The signal archive: a directory of Parquet tables, always read with explicit schemas."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import broadcast, col, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from signalloom.functions.instants import TimeWindow
from signalloom.functions.names import any_of, named
from signalloom.functions.readings import SIGNAL_KEYS, is_usable, unwrap_vector
from signalloom.session import create_small_df
from signalloom.sources.files import HadoopFileSystem

DEFAULT_SYSTEM = "CTRL"
BATCH_BYTES = 2**40
# Maximum number of names in a pushed-down IN filter; longer lists use a semi join.
MAX_LISTED_NAMES = 200

# The Spark type of a reading in each of the four signal tables.
READING_TYPES = {
    "scalar": "DOUBLE",
    "long": "BIGINT",
    "string": "STRING",
    "vector": "STRUCT<elements: ARRAY<DOUBLE>>",
}
VALUE_TYPES = tuple(READING_TYPES)

SCHEMAS = {
    **{
        f"signals_{value_type}": (
            f"ts_ns BIGINT, system_name STRING, variable_name STRING, reading {spark_type}, logged_at TIMESTAMP"
        )
        for value_type, spark_type in READING_TYPES.items()
    },
    "entity_records": (
        "ts_ns BIGINT, system_name STRING, entity_keys MAP<STRING, STRING>, reading DOUBLE, logged_at TIMESTAMP"
    ),
    "signal_catalog": "variable_name STRING, system_name STRING, value_type STRING, unit STRING, description STRING",
    "runs": "run_no BIGINT, start_ns BIGINT, end_ns BIGINT",
    "run_modes": "run_no BIGINT, mode_name STRING, start_ns BIGINT, end_ns BIGINT",
    "signal_groups": "group_id BIGINT, group_name STRING, group_props MAP<STRING, STRING>",
    "group_members": "group_id BIGINT, association STRING, variable_name STRING",
    "extract_requests": "request_id BIGINT, system_name STRING, patterns ARRAY<STRING>, t0_text STRING, t1_text STRING",
}


@dataclass(frozen=True)
class Signal:
    """A signal identified by exact name, value type and system. Matches no rows if ``system`` is None."""

    name: str
    value_type: str = "scalar"
    system: str | None = DEFAULT_SYSTEM

    def selects(self) -> Column:
        """Return a predicate matching this signal's rows."""
        return (col("variable_name") == self.name) & (col("system_name") == self.system)


@dataclass(frozen=True)
class Field:
    """Selects the signal ``<device>:<name>`` across all devices and systems."""

    name: str
    value_type: str = "scalar"

    def selects(self) -> Column:
        """Return a predicate matching this field's rows."""
        return col("variable_name").endswith(f":{self.name}")


Layout = Mapping[str, Signal | Field]
"""Maps each column name of a wide table to its source signal."""


def usable(df: DataFrame) -> DataFrame:
    """Filter to rows with a usable ``reading`` and unwrap vectors to plain arrays."""
    reading = col("reading")
    data_type = df.schema["reading"].dataType
    return df.where(is_usable(reading, data_type)).withColumn(
        "reading", unwrap_vector(reading, data_type)
    )


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def to_sparse_columns(
    readings_by_type: Mapping[str, DataFrame], layout: Layout
) -> DataFrame:
    """Union readings into a sparse wide table, with each reading in its signal's column and null in the others."""
    dfs = []
    for value_type, df in readings_by_type.items():
        signal_cols = [
            when(source.selects(), col("reading")).alias(name)
            for name, source in layout.items()
            if source.value_type == value_type
        ]
        dfs.append(
            df.select(*(name for name in df.columns if name != "reading"), *signal_cols)
        )
    return union_by_name(dfs)


def _build_source_predicate(sources: Sequence[Signal | Field]) -> Column:
    """Build a predicate matching any source. Uses one IN list per system to allow Parquet predicate pushdown."""
    names_by_system = defaultdict(list)
    for source in sources:
        if isinstance(source, Signal):
            names_by_system[source.system].append(source.name)
    predicates = [
        (col("system_name") == system)
        & col("variable_name").isin(names_by_system[system])
        for system in names_by_system
    ]
    return any_of(
        [
            *predicates,
            *(source.selects() for source in sources if isinstance(source, Field)),
        ]
    )


def _filter_by_sources(df: DataFrame, sources: Sequence[Signal | Field]) -> DataFrame:
    """Filter to rows matching any source. Long name lists use a broadcast that is no larger than their layout."""
    if len(sources) <= MAX_LISTED_NAMES or any(
        isinstance(source, Field) for source in sources
    ):
        return df.where(_build_source_predicate(sources))
    signal_keys = [(source.system, source.name) for source in sources]
    keys_df = create_small_df(
        df.sparkSession, signal_keys, "system_name STRING, variable_name STRING"
    )
    filtered_df = df.where(
        col("system_name").isin(
            list(dict.fromkeys(system for system, _ in signal_keys))
        )
    )
    return filtered_df.join(broadcast(keys_df), list(SIGNAL_KEYS), "left_semi").select(
        *map(named, df.columns)
    )


class Archive:
    """Reads the archive at ``path``, where each table is a file or directory named ``<table>.parquet``.

    Tables stored elsewhere, e.g. in a metastore, can be passed by name through ``tables``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str = "",
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._tables = dict(tables or {})

    def table(self, name: str) -> DataFrame:
        """Read an archive table by name, without filtering."""
        if name not in SCHEMAS:
            raise ValueError(f"the archive has no table {name!r}")
        if name in self._tables:
            return self._tables[name]
        return _read_with_schema(self.spark.read, name, f"{self.path}/{name}.parquet")

    def raw(self, value_type: str) -> DataFrame:
        """Read all rows of a value type, including duplicates and missing readings."""
        return self.table(f"signals_{value_type}")

    def readings(self, source: str | Signal | Field) -> DataFrame:
        """Read the usable rows of a value type, signal or field, without deduplicating."""
        if isinstance(source, str):
            return usable(self.raw(source))
        return usable(self.raw(source.value_type).where(source.selects()))

    def selected(
        self, layout: Layout, window: TimeWindow | None = None
    ) -> dict[str, DataFrame]:
        """Return the usable rows of a layout's signals, keyed by value type. Each table is scanned only once."""
        if not layout:
            raise ValueError("name at least one signal")
        readings_by_type = {}
        for value_type in dict.fromkeys(
            source.value_type for source in layout.values()
        ):
            sources = [
                source for source in layout.values() if source.value_type == value_type
            ]
            df = _filter_by_sources(self.readings(value_type), sources)
            readings_by_type[value_type] = (
                df if window is None else df.where(window.holds())
            )
        return readings_by_type

    def cells(self, layout: Layout) -> DataFrame:
        """Read the usable rows of a layout's signals as a sparse wide table; see :func:`to_sparse_columns`."""
        return to_sparse_columns(self.selected(layout), layout)

    def stream(self, value_type: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Read a value type's table as a file stream.

        A backlog is processed in micro-batches of about ``batch_bytes``, with progress saved after each.
        """
        name = f"signals_{value_type}"
        path = f"{self.path}/{name}.parquet"
        if HadoopFileSystem(self.spark, path).is_file(path):
            # The file source rejects a path to a single file, but accepts a glob that matches it.
            path = f"{self.path}/{{{name}.parquet}}"
        return _read_with_schema(
            self.spark.readStream.option("maxBytesPerTrigger", batch_bytes), name, path
        )


def _read_with_schema(
    reader: DataFrameReader | DataStreamReader, name: str, path: str
) -> DataFrame:
    """Read a table with exactly its declared columns, even if it is partitioned."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return reader.schema(schema).parquet(path).selectExpr(*schema.names)
