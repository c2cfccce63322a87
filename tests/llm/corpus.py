"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from signalloom.session import create_small_df

SYLLABLES = [
    "an",
    "er",
    "th",
    "in",
    "on",
    "re",
    "ly",
    "st",
    "ble",
    "tion",
    "é",
    "ß",
    "ña",
    "ou",
    "sh",
    "nd",
]

# Names that the operators use for intermediate and output columns.
CLASHING_COLUMNS = [
    "row",
    "words",
    "lines",
    "line",
    "text_hash",
    "n_words",
    "kept",
    "votes",
    "removed",
    "shard",
    "class_id",
    "score",
    "held_out",
    "leaks",
    "toxic",
    "start",
    "payload",
    "odd.`name",
]


def make_text(seed: int, n_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_paragraphs(seed: int, n_lines: int, n_words: int = 12) -> str:
    """Generate text with one random sentence per line."""
    return "\n".join(
        f"{make_text(seed * 100_003 + line, n_words).capitalize()}."
        for line in range(n_lines)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    words, rng = text.split(" "), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ids and texts in a few partitions, with extra columns to test for name collisions."""
    return with_clashing_columns(
        create_small_df(spark, rows, "doc_id BIGINT, text STRING").coalesce(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in ``CLASHING_COLUMNS``, plus a map column, which Spark can't compare."""
    return df.select(
        "*",
        *(lit(name).alias(name) for name in CLASHING_COLUMNS),
        expr("map(1, 2)").alias("tags"),
    )
