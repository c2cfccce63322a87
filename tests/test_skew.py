"""Tests that hot keys are detected and redistributed without changing results."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    greatest,
    lit,
    repeat,
    struct,
    when,
)

from signalloom.operators.components import component_roots
from signalloom.operators.dedup import find_conflicts, keep_first, mark_first
from signalloom.operators.series import Series
from signalloom.operators.skew import (
    SLICES_PER_TASK,
    fits_broadcast,
    join_lookup,
    measure_load,
    apply_bloom_filter,
)
from signalloom.plans.catalog.lookup import get_group_signals
from signalloom.session import create_small_df
from tests.building import (
    NAN,
    T,
    make_archive,
    log,
    signal_row,
    get_physical_plan,
    collect_rows,
    settings,
)

N_ROWS = 300_000
N_TASKS = 16


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Yield a skewed DataFrame where key 0 has a third of the rows, mostly concentrated in a narrow time range."""
    step = when(col("id") % 30 == 0, 10**9).otherwise(1000)
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000 + 1)
    with settings(spark, {"spark.sql.shuffle.partitions": str(N_TASKS)}):
        yield spark.range(N_ROWS).select(
            key.alias("key"), (T + col("id") * step).alias("ts_ns")
        )


def test_measure_load_flags_only_hot_key(skewed):
    assert collect_rows(
        skewed.where(measure_load(skewed, ["key"]).is_hot()).select("key").distinct()
    ) == [(0,)]
    assert not measure_load(skewed.where("key > 0"), ["key"]).hot_hashes


@pytest.mark.parametrize("keys", [["key"], []])
def test_largest_slice_is_under_half_of_average_task_size(skewed, keys):
    series = Series.of(skewed, keys)
    max_slice_rows = (
        series.rows.groupBy(*series.partition).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < N_ROWS / N_TASKS / 2


def test_slice_boundaries_are_computed_per_hot_key(skewed):
    # Key 0 keeps its third of the rows, and eight more keys share the rest.
    series = Series.of(skewed.withColumn("key", ceil(col("key") / 125)), ["key"])
    assert len(series.load.hot_hashes) == 9
    assert (
        series.rows.select(*series.partition).distinct().count()
        <= series.n_slices
        <= SLICES_PER_TASK * N_TASKS + 9
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        matched_keys = {
            key
            for (key,) in apply_bloom_filter(
                spark.range(2000), spark.range(100), ["id"]
            ).collect()
        }
    assert set(range(100)) <= matched_keys and len(matched_keys) < 400


def test_fits_broadcast_uses_byte_size_not_row_count(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(
            spark.range(2).withColumn("text", repeat(lit("x"), 6000))
        )
        assert not fits_broadcast(
            spark.range(2).withColumn("vector", struct(array_repeat(lit(1.0), 800)))
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    df = spark.range(0, 200, numPartitions=5).select(
        greatest(col("id") % 10 - 6, lit(0)).alias("key")
    )
    lookup_df = create_small_df(
        spark, [(0, "x"), (0, "y"), (1, "z"), (7, "unused")], "key BIGINT, label STRING"
    )
    salted_df = join_lookup(df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(
        salted_df
    ) and "Broadcast" not in get_physical_plan(salted_df)
    assert collect_rows(salted_df) == collect_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_is_copartitioned_with_series_slices(spark, as_if_huge, how):
    df = log(
        spark,
        [
            signal_row(name, T + 1000 * step, 1.0)
            for step, name in enumerate("A" * 200 + "BBCD")
        ],
    )
    lookup_rows = [
        ("CTRL", "A", 1),
        ("CTRL", "A", 2),
        ("CTRL", "B", 3),
        ("INJ", "C", 4),
    ]
    lookup_df = create_small_df(
        spark, lookup_rows, "system_name STRING, variable_name STRING, label INT"
    )
    series = Series.of_samples(df)
    joined_df = series.join(lookup_df, how)
    assert (
        series.is_sliced
        and len(re.findall(r"\) Exchange", get_physical_plan(joined_df))) == 2
    )
    assert collect_rows(joined_df) == collect_rows(
        series.table().join(lookup_df, list(series.keys), how)
    )


def test_deduplication_handles_heavily_duplicated_row(spark, any_size):
    duplicate_rows = [signal_row("A", T, 2.0, at=5)] * 300
    df = log(
        spark,
        [
            *duplicate_rows,
            signal_row("A", T, None, at=1),
            signal_row("A", T, NAN, at=7),
            signal_row("A", T + 1, 3.0),
        ],
    )
    deduplicated_df = keep_first(df, count_dropped=True)
    assert collect_rows(deduplicated_df, "ts_ns", "reading", "n_dropped") == [
        (T, None, 301),
        (T + 1, 3.0, 0),
    ]

    marked_rows = mark_first(df, ["logged_at"], "is_first").table().collect()
    assert len(marked_rows) == 303
    assert sorted((row.ts_ns, row.reading) for row in marked_rows if row.is_first) == [
        (T, None),
        (T + 1, 3.0),
    ]
    assert collect_rows(
        find_conflicts(df), "ts_ns", "n_rows", "n_writes", "n_readings"
    ) == [(T, 302, 3, 2)]


def test_connected_components_handle_long_chains_and_large_star_graphs(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 50) for leaf in range(10, 50)),
        (7, 7),
        (3, 2),
        (2, 3),
    ]
    expected = [
        (3, 2),
        *((node, 10) for node in range(11, 51)),
        *((node, 100) for node in range(101, 160)),
    ]
    assert (
        collect_rows(
            component_roots(create_small_df(spark, edges, "a BIGINT, b BIGINT"))
        )
        == expected
    )


def test_group_lookup_salts_both_skewed_join_keys_and_preserves_members(
    spark, as_if_huge
):
    memberships = [(0, f"D:{i}") for i in range(40)] + [
        (group_id, "D:0") for group_id in range(1, 41)
    ]
    archive = make_archive(
        spark,
        signal_groups=[(group_id, f"group {group_id}", None) for group_id in range(41)],
        group_members=[(group_id, "selected", name) for group_id, name in memberships],
        signal_catalog=[(f"D:{i}", "CTRL", "scalar", None, None) for i in range(40)],
    )
    members_df = get_group_signals(archive)
    assert collect_rows(members_df, "group_id", "variable_name") == sorted(memberships)
    assert set(
        re.findall(r"hashpartitioning\((\w+)#\w+, _salt", get_physical_plan(members_df))
    ) == {"group_id", "variable_name"}
