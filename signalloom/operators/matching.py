"""Match a table of patterns against a table of names without a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    explode,
    length,
    lit,
    min_by,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from signalloom.functions.names import extract_pattern_literals, matches
from signalloom.operators.skew import join_lookup
from signalloom.session import checkpoint_table

GRAM_LENGTHS = (0, 1, 4, 10)


def match_patterns(
    patterns: DataFrame, names: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct matching pairs of ``pattern`` and ``variable_name`` that have the same ``keys``.

    A name can only match if it contains every literal n-gram of the pattern. Each pattern therefore uses
    its n-gram found in the fewest names as a join key, and is evaluated against only those names.
    A wildcard-only pattern uses the empty n-gram, which every name contains.
    """
    names = checkpoint_table(names.select(*keys, "variable_name").distinct())
    name_grams = _explode_ngrams(names.withColumn("_text", col("variable_name")))
    literals = explode(array_append(extract_pattern_literals(col("pattern")), ""))
    pattern_grams = _explode_ngrams(
        patterns.select(*keys, "pattern").distinct().withColumn("_text", literals)
    )

    join_keys = [*keys, "gram"]
    shared_grams = join_lookup(
        name_grams, pattern_grams.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    gram_counts = pattern_grams.join(
        shared_grams.groupBy(*join_keys).count(), join_keys, "left"
    )
    rarest_grams = gram_counts.groupBy(*keys, "pattern").agg(
        min_by("gram", zeroifnull("count")).alias("gram")
    )
    candidates = join_lookup(name_grams, checkpoint_table(rarest_grams), join_keys)
    matched = candidates.where(matches(col("variable_name"), col("pattern")))
    return matched.select(*keys, "pattern", "variable_name").distinct()


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``_text`` into one row per hashed n-gram, for each length in ``GRAM_LENGTHS``."""
    text_length = length("_text")
    gram_length = col("_length")
    with_length = df.withColumn("_length", explode(lit(list(GRAM_LENGTHS)))).where(
        gram_length <= text_length
    )
    last_start = when(gram_length == 0, 1).otherwise(text_length - gram_length + 1)
    with_start = with_length.withColumn("_start", explode(sequence(lit(1), last_start)))
    gram = xxhash64(col("_text").substr(col("_start"), gram_length))
    return with_start.withColumn("gram", gram).drop("_text", "_length", "_start")
