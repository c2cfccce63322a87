"""Test helpers for building small archives and overriding the Spark session config."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalloom.session import MIN_SPLIT_ROWS_CONF, create_small_df
from signalloom.sources.archive import SCHEMAS, Archive

LARGE_SCALE_CONF = {
    MIN_SPLIT_ROWS_CONF: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "13",
}
NAN, INF = float("nan"), float("inf")

# At this timestamp, adjacent doubles are 256 nanoseconds apart, so any cast to double visibly loses precision.
T = 1_740_787_200_000_417_331


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Override session config values, restoring the originals on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def signal_row(
    name: str, ts_ns: int, reading: Any, at: int = 0, system: str = "CTRL"
) -> tuple:
    """Build a signal table row with ingestion time ``at``, in microseconds. A list reading becomes a vector."""
    return (
        ts_ns,
        system,
        name,
        {"elements": reading} if isinstance(reading, list) else reading,
        at,
    )


def log(
    spark: SparkSession, rows: Iterable[tuple], value_type: str = "scalar"
) -> DataFrame:
    """Create a signal DataFrame from :func:`signal_row` tuples."""
    return create_small_df(spark, rows, SCHEMAS[f"signals_{value_type}"])


def make_archive(spark: SparkSession, **tables: Iterable[tuple]) -> Archive:
    """Create an archive containing only the given tables."""
    return Archive(
        spark,
        tables={
            name: create_small_df(spark, rows, SCHEMAS[name])
            for name, rows in tables.items()
        },
    )


def write_archive(
    archive_dir: Path, tables: Mapping[str, Iterable[tuple]], part: int = 0
) -> str:
    """Write one Parquet part file for each of the given tables under ``archive_dir``."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        (archive_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            archive_dir / f"{name}.parquet" / f"part-{part}.parquet",
        )
    return str(archive_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by :func:`sort_rows`."""
    return sort_rows(
        tuple(row[name] for name in columns) if columns else tuple(row)
        for row in df.collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan that ``explain`` prints."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
