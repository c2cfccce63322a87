"""Spark session configuration and helpers for storing intermediate results in the shared checkpoint directory."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MIN_SPLIT_ROWS_CONF = "spark.signalloom.minSplitRows"
DEFAULT_MIN_SPLIT_ROWS = 5_000
MAX_COLUMNS_CONF = "spark.signalloom.maxColumns"

Item = TypeVar("Item")
Result = TypeVar("Result")


def local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session. On a cluster, use the session provided by spark-submit instead."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("signalloom")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_min_split_rows(spark: SparkSession) -> int:
    """Return the row count above which a key may be split across tasks."""
    return max(1, int(spark.conf.get(MIN_SPLIT_ROWS_CONF, str(DEFAULT_MIN_SPLIT_ROWS))))


def get_max_columns(spark: SparkSession) -> int | None:
    """Return the maximum number of signal columns in a wide table, or None if no limit is set."""
    setting = spark.conf.get(MAX_COLUMNS_CONF, None)
    return None if setting is None else int(setting)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes, negative if automatic broadcasts are disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which must be accessible to all executors.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="signalloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_table(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so the result survives executor loss."""
    spark = table.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return table.checkpoint()


def written(
    table: DataFrame, path: str | None = None, *, rows_per_file: int | None = None
) -> DataFrame:
    """Write a DataFrame as Parquet to a new path, by default under the checkpoint directory, and read it back.

    Prefer this to :func:`checkpoint_table` for large tables that are scanned repeatedly: the output is smaller
    and supports column pruning. Spark reads Parquet in batches of thousands of rows, so limit
    ``rows_per_file`` if individual rows are very large.
    """
    path = path or new_scratch_path(table.sparkSession, "stage")
    writer = (
        table.write
        if rows_per_file is None
        else table.write.option("maxRecordsPerFile", rows_per_file)
    )
    writer.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def create_single_row_df(spark: SparkSession, /, **values: Column) -> DataFrame:
    """Create a single-row DataFrame from constant expressions."""
    return spark.range(0, 1, numPartitions=1).select(
        *(value.alias(name) for name, value in values.items())
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows. Uses Arrow so that reading it doesn't start a Python worker."""
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply ``func`` to a few independent items concurrently, so small Spark jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
