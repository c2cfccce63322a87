"""Line-level deduplication with winnowing (Schleimer et al., 2003), using only Spark SQL expressions.

The minimum line hash in each window of ``min_run`` lines is a fingerprint, so two identical runs of that
length are guaranteed to share one. Each fingerprint is joined to its first occurrence in the corpus, and
the match is extended in both directions. Adjacent fingerprints are at most one window apart, so their
combined matches cover runs of any length. Single-line runs are joined on their line hash.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    inline,
    length,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from signalloom.llm.batches import row_as_struct
from signalloom.llm.words import WHITESPACE
from signalloom.operators.skew import with_bloom_filter_flag
from signalloom.session import get_shuffle_partitions, written
from signalloom.sources.archive import union_by_name

# Matches the newline before a non-blank line, so blank lines stay attached to the preceding line.
LINE_BREAK = r"\n(?=[ \t\x0B\f\r]*+[^\n])"
DOCUMENT_KEYS = ("doc_id", "text_hash")
LINE_KEYS = (*DOCUMENT_KEYS, "line")
# Join keys with fewer occurrences than this are never salted.
PLACES_PER_SALT = 100


@dataclass(frozen=True)
class RunRule:
    """Criteria for a run of lines. Isolated short, rare lines are excluded because they may repeat by chance.

    Attributes:
        min_run: Minimum number of consecutive lines that form a run, regardless of their length.
        single_lines: Whether a single line counts as a run if it is long, frequent or the only line in its document.
        long_chars: Minimum number of characters for a line to count as long.
        frequent_documents: Minimum number of documents a line must appear in to count as frequent.
    """

    min_run: int = 2
    single_lines: bool = True
    long_chars: int = 40
    frequent_documents: int = 5


def dedup_lines(docs: DataFrame, rule: RunRule | int | None = None) -> DataFrame:
    """Remove every line in a run that duplicates an earlier run.

    ``rule`` defines a run. An integer sets the minimum run length and disables the single-line criteria.

    Occurrences are ordered by document id, then by line number. Leading and trailing whitespace is ignored when
    comparing lines. Blank lines are not counted, and are kept or removed along with the preceding line.

    Each input row produces one output row, so empty input gives empty output. Null texts stay null. Rows with a
    null id pass through unchanged and are never matched. Duplicate rows are treated as one document and get the
    same result; different texts with the same id are separate documents, ordered by text hash.

    Returns:
        ``doc_id``, ``n_lines`` before deduplication, ``n_removed_lines``, and the remaining ``text``.
    """
    return _with_deduplicated_text(docs.select("doc_id", "text"), rule).select(
        "doc_id", "n_lines", "n_removed_lines", "text"
    )


def drop_repeated_lines(
    docs: DataFrame, rule: RunRule | int | None = None
) -> DataFrame:
    """Deduplicate as in :func:`dedup_lines`, keeping all input columns and dropping rows that lose every line."""
    remaining = _with_deduplicated_text(docs, rule).where(
        "n_removed_lines = 0 OR n_removed_lines < n_lines"
    )
    return remaining.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _with_deduplicated_text(docs: DataFrame, rule: RunRule | int | None) -> DataFrame:
    rule = (
        RunRule(rule, single_lines=False)
        if isinstance(rule, int)
        else rule or RunRule()
    )
    if rule.min_run < 1:
        raise ValueError("min_run must be at least 1")
    keyed_docs = docs.select(
        row_as_struct(docs), "doc_id", xxhash64("text").alias("text_hash")
    )
    docs_with_id = keyed_docs.where(col("doc_id").isNotNull())
    runs = _find_repeated_runs(docs_with_id, rule.min_run)
    duplicate_lines = runs.select(
        *DOCUMENT_KEYS, explode(sequence("first_line", "last_line")).alias("line")
    )
    if rule.single_lines:
        duplicate_lines = duplicate_lines.union(
            _find_repeated_single_lines(docs_with_id, rule)
        )
    removals = written(
        duplicate_lines.groupBy(*DOCUMENT_KEYS).agg(
            collect_set("line").alias("removed")
        )
    )
    # Prefilter with a Bloom filter so only documents that may have lines to remove are shuffled.
    flagged = with_bloom_filter_flag(keyed_docs, removals, ["doc_id"], "in_doubt")
    joined = union_by_name(
        [
            flagged.where("in_doubt").join(removals, list(DOCUMENT_KEYS), "left"),
            flagged.where("NOT in_doubt"),
        ]
    )

    lines, removed = col("lines"), col("removed")
    retained_lines = transform(
        array_except(sequence(lit(0), size(lines) - 1), removed),
        lambda line: lines[line],
    )
    n_lines = size(lines) - (_trim_line(lines[0]) == "").cast("int")
    return joined.withColumn("lines", split("row.text", LINE_BREAK)).select(
        "row",
        "doc_id",
        coalesce(n_lines, lit(0)).cast("long").alias("n_lines"),
        coalesce(array_size(removed), lit(0)).cast("long").alias("n_removed_lines"),
        when(removed.isNull(), col("row.text"))
        .otherwise(array_join(retained_lines, "\n"))
        .alias("text"),
    )


def _find_repeated_runs(keyed_docs: DataFrame, min_run: int) -> DataFrame:
    """Return possibly overlapping ``first_line`` to ``last_line`` ranges that cover all duplicate runs."""
    radius, line = min_run - 1, col("line")
    matches = _find_later_occurrences(
        written(_fingerprints(keyed_docs, min_run)), "fingerprint", "context"
    )
    extended = written(
        matches.select(
            *LINE_KEYS,
            "context",
            _context_match_length(range(radius - 1, -1, -1)).alias("back"),
            _context_match_length(range(radius + 1, 2 * radius + 1)).alias("ahead"),
        )
    )
    back, ahead = col("back"), col("ahead")
    fingerprint_runs = extended.where(back + ahead >= radius).select(
        *DOCUMENT_KEYS, line - back, line + ahead
    )

    # A window that doesn't match at the fingerprint's first occurrence may still match at another occurrence.
    # Using the full window as the join key finds these without comparing all occurrences of a common line pairwise.
    lead, window = col("lead"), col("window")
    unmatched = (
        extended.withColumn("lead", explode(sequence(lit(0), lit(radius))))
        .where((lead > back) | (radius - lead > ahead))
        .withColumn(
            "window", array_compact(F.slice("context", min_run - lead, min_run))
        )
        .where(
            (size(window) == min_run) & (array_min(window) == col("context")[radius])
        )
        .select(*DOCUMENT_KEYS, (line - lead).alias("line"), window)
    )
    window_runs = _find_later_occurrences(unmatched, "window").select(
        *DOCUMENT_KEYS, line, line + radius
    )
    return fingerprint_runs.union(window_runs).toDF(
        *DOCUMENT_KEYS, "first_line", "last_line"
    )


def _find_repeated_single_lines(keyed_docs: DataFrame, rule: RunRule) -> DataFrame:
    """Return the keys of duplicate lines that are long, frequent or the only line in their document."""
    contents = col("contents")
    content = col("content")
    split_docs = keyed_docs.select(
        *DOCUMENT_KEYS,
        transform(split("row.text", LINE_BREAK), _trim_line).alias("contents"),
    )
    with_counts = split_docs.withColumn(
        "n_lines", size(contents) - (contents[0] == "").cast("int")
    )
    lines = with_counts.select(
        *DOCUMENT_KEYS, "n_lines", posexplode_outer(contents).alias("line", "content")
    )
    is_run = ((length(content) >= rule.long_chars) | (col("n_lines") == 1)).alias(
        "is_run"
    )
    occurrences = written(
        lines.where(content != "").select(
            *LINE_KEYS, xxhash64(content).alias("hash"), is_run
        )
    )
    repeats = _find_later_occurrences(
        occurrences,
        "hash",
        is_frequent=count_distinct(*DOCUMENT_KEYS) >= rule.frequent_documents,
    )
    return repeats.where("is_run OR is_frequent").select(*LINE_KEYS)


def _fingerprints(keyed_docs: DataFrame, min_run: int) -> DataFrame:
    """Return each window's minimum hash, its ``line`` and the ``context`` of hashes within ``min_run - 1`` lines."""
    hashes = col("hashes")

    def hash_line(line: Column) -> Column:
        # Only leading blank lines can be empty. Hash the document keys instead so they never match.
        return when(_trim_line(line) != "", xxhash64(_trim_line(line))).otherwise(
            xxhash64(*DOCUMENT_KEYS)
        )

    def find_min_hash_line(start: Column) -> Column:
        window = F.slice(hashes, start + 1, min_run)
        return start + array_position(window, array_min(window)).cast("int") - 1

    def build_fingerprint(line: Column) -> Column:
        context = array(
            *(get(hashes, line + offset) for offset in range(1 - min_run, min_run))
        )
        return struct(
            hashes[line].alias("fingerprint"),
            line.alias("line"),
            context.alias("context"),
        )

    starts = when(size(hashes) >= min_run, sequence(lit(0), size(hashes) - min_run))
    hashed = keyed_docs.select(
        *DOCUMENT_KEYS,
        transform(split("row.text", LINE_BREAK), hash_line).alias("hashes"),
    )
    fingerprint_lines = array_distinct(transform(starts, find_min_hash_line))
    return hashed.select(
        *DOCUMENT_KEYS, inline(transform(fingerprint_lines, build_fingerprint))
    )


def _find_later_occurrences(
    occurrences: DataFrame, key: str, *extra_cols: str, **extra_aggs: Column
) -> DataFrame:
    """Return all but the first occurrence of each key, using a salted join to handle skew.

    Each row gets a ``first`` struct with the first occurrence and its ``extra_cols``, plus the key's ``extra_aggs``.
    """
    aggregates = {
        "first": F.min(struct(*LINE_KEYS, *extra_cols)),
        "n": count("*"),
        **extra_aggs,
    }
    key_stats = occurrences.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    repeated = written(key_stats.where("n > 1"))
    spark = occurrences.sparkSession
    n_rows = repeated.agg(F.sum("n")).first()[0] or 0
    salted = repeated.withColumn(
        "n_salts",
        ceil(col("n") / max(n_rows / get_shuffle_partitions(spark), PLACES_PER_SALT)),
    )
    # Safe to broadcast: a hot key exceeds the average partition size, so hot keys can't outnumber partitions.
    hot_keys = broadcast(salted.where("n_salts > 1").select(key, "n_salts"))
    salt = pmod(xxhash64(*LINE_KEYS), coalesce("n_salts", lit(1)))
    first_rows = salted.select(
        key,
        "first",
        *extra_aggs,
        explode(sequence(lit(0), col("n_salts") - 1)).alias("salt"),
    )
    joined = (
        occurrences.join(hot_keys, key, "left")
        .withColumn("salt", salt)
        .join(first_rows, [key, "salt"])
    )
    return joined.where(
        struct(*LINE_KEYS) != struct(*(f"first.{name}" for name in LINE_KEYS))
    )


def _context_match_length(indexes: range) -> Column:
    """Count the leading ``indexes`` at which the context matches that of the first occurrence."""
    matches = [
        coalesce(col("context")[i] == col("first.context")[i], lit(False))
        for i in indexes
    ]
    return array_position(array(*matches, lit(False)), False).cast("int") - 1


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(WHITESPACE))
