"""Global row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from signalloom.session import checkpoint_table


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a 1-based row number as ``output_col``, ordered by ``order_by``.

    After a range sort, each partition numbers its own rows, and the partition sizes give the global
    offsets. The checkpoint fixes the range boundaries, which Spark would otherwise resample.
    """
    sorted_df = checkpoint_table(
        df.orderBy(*order_by).withColumns(
            {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("_part").agg(
        count("*").alias("_size"), F.max("_id").alias("_last_id")
    )
    # The window and the broadcast hold at most one row per shuffle partition.
    cumulative_count = F.sum("_size").over(Window.orderBy("_part"))
    offsets = partition_stats.select(
        "_part", (cumulative_count - col("_last_id")).alias("_offset")
    )
    numbered = sorted_df.join(broadcast(offsets), "_part").withColumn(
        output_col, col("_id") + col("_offset")
    )
    return numbered.drop("_part", "_id", "_offset")
