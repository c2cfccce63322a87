"""Benchmark decontamination: detect documents that contain benchmark items.

Each corpus passage is used as a query against a BM25 index of the items. Index terms are word bigrams,
since unigrams would let any long passage retrieve any short item. Retrieved candidates are verified
by their word n-gram overlap with the item's question and answer.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_substr,
    sha2,
    size,
    sort_array,
    substr,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from signalloom.llm.batches import (
    split_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    row_as_struct,
    sanitize_text,
)
from signalloom.llm.bm25 import Bm25Index, CollectionStats
from signalloom.llm.words import Words, hash_shingles, split_terms
from signalloom.operators.skew import join_lookup, with_bloom_filter_flag
from signalloom.session import written
from signalloom.sources.archive import union_by_name

TERM_WORDS = 2
# Passages are sliding windows of 2 * STRIDE terms, so any index entry of up to STRIDE terms is fully
# contained in one of them. Longer items are split into multiple entries.
STRIDE = 64

LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "score": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
        }
    )
)
Leak = tuple[int, float, float | None, float | None]


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        run_words: The n-gram size. An item's word is matched if it is part of an n-gram that also occurs in the
            text. A shorter question or answer must match in full.
        enough_words: The number of matched words sufficient for a leak. For items under twice this length,
            matching half of the words is sufficient.
        min_words: The minimum number of matched words for any leak, to rule out chance matches.
        min_score: The retrieval threshold. A verbatim leak of the minimum size scores about 0.5.
        index_bytes: The size of item text per broadcast index. A larger benchmark is split into partitions of
            about this size, each requiring a pass over the documents. Term weights are computed over the whole
            benchmark, so results do not depend on this setting.
    """

    run_words: int = 5
    enough_words: int = 13
    min_words: int = 8
    min_score: float = 0.3
    index_bytes: int = 4 << 20


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule | None = None
) -> DataFrame:
    """Search all documents for all benchmark items, ignoring case and punctuation.

    If the benchmark fits in one index, no documents are shuffled. Otherwise, only those that may contain a leak are.

    Returns one row per input row, even for null or duplicate ids. A null or empty text is never contaminated.
    A null question or answer is treated as empty and has a null overlap. Items are deduplicated, and if there
    are no items, no document is contaminated.

    Args:
        docs: The documents to search.
        items: A DataFrame with an integer ``item_id``, ``question`` and ``answer``.
        rule: The leak detection thresholds.

    Returns:
        ``doc_id``, ``contaminated`` and ``leaks``. Each leak has the ``item_id``, its best retrieval ``score``,
        and the fractions of words matched as ``question_overlap`` and ``answer_overlap``.
    """
    docs_with_leaks = _with_leaks(
        docs.select("doc_id", "text"), items, rule or LeakRule()
    )
    return docs_with_leaks.select(
        "row.doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule | None = None
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated, preserving all columns."""
    return (
        _with_leaks(docs, items, rule or LeakRule())
        .where(size("leaks") == 0)
        .select("row.*")
    )


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a question and an answer. The last of multiple sentences is the answer."""
    text = sanitize_text()
    question = coalesce(regexp_substr(text, lit(r"(?s)^.*[.?!:]\s(?=\s*\S)")), text)
    answer = substr(text, length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _with_leaks(docs: DataFrame, items: DataFrame, rule: LeakRule) -> DataFrame:
    """Return each document as a ``row`` struct alongside its ``leaks``."""
    text_cols = [sanitize_text(name).alias(name) for name in ("question", "answer")]
    distinct_items = items.select(col("item_id").cast("long"), *text_cols).distinct()
    n_bytes = (
        distinct_items.agg(
            F.sum(octet_length("question") + octet_length("answer") + 8)
        ).first()[0]
        or 0
    )
    if n_bytes <= rule.index_bytes:
        return docs.select(
            row_as_struct(docs),
            sort_array(_search_index(_broadcast_index(distinct_items, rule))).alias(
                "leaks"
            ),
        )

    hashed_docs = docs.select(
        row_as_struct(docs), "text", unhex(sha2(sanitize_text(), 256)).alias("content")
    )
    leaks = _find_leaks_by_content(
        hashed_docs,
        written(distinct_items),
        math.ceil(n_bytes / rule.index_bytes),
        rule,
    )
    flagged = with_bloom_filter_flag(
        hashed_docs.drop("text"), leaks, ["content"], "in_doubt"
    )
    joined = union_by_name(
        [
            join_lookup(flagged.where("in_doubt"), leaks, ["content"], "left"),
            flagged.where("NOT in_doubt"),
        ]
    )
    return joined.select("row", coalesce("leaks", array()).alias("leaks"))


def _find_leaks_by_content(
    hashed_docs: DataFrame, items: DataFrame, n_partitions: int, rule: LeakRule
) -> DataFrame:
    """Return the ``leaks`` per contaminated ``content`` hash. Each index is destroyed before the next is built."""
    partitioned_items = items.withColumn(
        "part", pmod(xxhash64(*items.columns), lit(n_partitions))
    )
    partition_results = []
    for partition_id, stats in enumerate(
        _iter_collection_stats(partitioned_items, n_partitions)
    ):
        index = _broadcast_index(
            partitioned_items.where(col("part") == partition_id), rule, stats
        )
        leaks = hashed_docs.select(
            "content", posexplode(_search_index(index)).alias("position", "leak")
        )
        partition_results.append(written(leaks.distinct()))
        index.destroy()
    return written(
        union_by_name(partition_results)
        .groupBy("content")
        .agg(sort_array(collect_list("leak")).alias("leaks"))
    )


def _iter_collection_stats(
    items: DataFrame, n_partitions: int
) -> Iterator[CollectionStats]:
    """Yield the global collection statistics for each ``part``, restricted to that partition's terms."""

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            terms, offsets, item_indices = _build_index_entries(_tokenize_items(batch))
            term_lists = pa.ListArray.from_arrays(offsets, terms.view(np.int64))
            yield pa.record_batch(
                {"part": batch["part"].take(item_indices), "terms": term_lists}
            )

    entries = written(items.mapInArrow(build_entries, "part long, terms array<long>"))
    n_entries, mean_length = entries.agg(count("*"), avg(size("terms"))).first()
    postings = entries.select("part", explode(array_distinct("terms")).alias("term"))
    doc_freqs = postings.groupBy("term").agg(
        count("*").alias("holders"), collect_set("part").alias("parts")
    )
    freqs_by_partition = written(
        doc_freqs.select("term", "holders", explode("parts").alias("part"))
    )
    for partition_id in range(n_partitions):
        freqs = freqs_by_partition.where(col("part") == partition_id).toArrow()
        yield CollectionStats(
            n_entries,
            mean_length,
            freqs["term"].to_numpy().view(np.uint64),
            freqs["holders"].to_numpy(),
        )


def _broadcast_index(
    items: DataFrame, rule: LeakRule, stats: CollectionStats | None = None
) -> Broadcast[ItemIndex]:
    return items.sparkSession.sparkContext.broadcast(
        ItemIndex(items.toArrow(), rule, stats)
    )


def _tokenize_items(items: pa.Table | pa.RecordBatch) -> Words:
    qa_pairs = zip(
        items["question"].to_pylist(), items["answer"].to_pylist(), strict=True
    )
    return split_terms(pa.array(map(" ".join, qa_pairs), pa.string()))


def _build_index_entries(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items into index entries and return the terms, the entry offsets and each entry's item index."""
    terms, offsets = hash_shingles(words, TERM_WORDS)
    n_terms = np.diff(offsets)
    n_entries = -(-n_terms // STRIDE)
    item_indices = offsets_to_parent_indices(lengths_to_offsets(n_entries))
    starts = (
        offsets[item_indices]
        + concat_ranges(np.zeros(1, np.int64), n_entries)
        * n_terms[item_indices]
        // n_entries[item_indices]
    )
    return terms, np.append(starts, len(terms)), item_indices


def _search_index(index: Broadcast[ItemIndex]) -> Column:
    def detect_leaks(texts: pa.Array) -> pa.Array:
        chunks = split_batches([pa.record_batch({"text": texts})])
        return pa.array(
            [leaks for chunk in chunks for leaks in index.value.leaks(chunk["text"])],
            LEAKS_TYPE,
        )

    return arrow_udf(detect_leaks, from_arrow_type(LEAKS_TYPE))(sanitize_text())


class ItemIndex:
    """A BM25 index of benchmark items for detecting leaks in texts."""

    def __init__(
        self, items: pa.Table, rule: LeakRule, stats: CollectionStats | None = None
    ):
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        words = _tokenize_items(items)
        self._words, self._word_offsets = hash_shingles(words, 1)
        self._question_lengths = split_terms(
            pa.array(items["question"].to_pylist(), pa.string())
        ).counts

        terms, offsets, self._entry_items = _build_index_entries(words)
        self._index = (
            Bm25Index(terms, offsets, 2 * rule.enough_words, stats)
            if len(terms)
            else None
        )

    def leaks(self, texts: pa.Array) -> list[list[Leak]]:
        """Return the leaks found in each text."""
        results: list[list[Leak]] = [[] for _ in range(len(texts))]
        candidates = self._retrieved(texts) if self._index else {}
        words, offsets = hash_shingles(
            split_terms(texts.take(np.fromiter(candidates, np.int64))), 1
        )
        for (row, hits_by_item), start, end in zip(
            candidates.items(), offsets[:-1], offsets[1:], strict=True
        ):
            verified = (
                self._verified(words[start:end], item_index, hits)
                for item_index, hits in hits_by_item.items()
            )
            results[row] = [leak for leak in verified if leak]
        return results

    def _retrieved(
        self, texts: pa.Array
    ) -> dict[int, dict[int, list[tuple[int, float]]]]:
        """Return the starting word offset and score of each matching passage, keyed by text and then by item."""
        terms, offsets = hash_shingles(split_terms(texts), TERM_WORDS)
        positions, term_ids = self._index.known(terms)
        rows = offsets_to_parent_indices(np.searchsorted(positions, offsets))
        n_passages = np.maximum((np.diff(offsets) - 1) // STRIDE, 1)
        passage_offsets = lengths_to_offsets(n_passages)
        stride_indices = (positions - offsets[rows]) // STRIDE
        passages = passage_offsets[rows] + np.clip(
            [stride_indices - 1, stride_indices], 0, n_passages[rows] - 1
        )

        candidates = defaultdict(lambda: defaultdict(list))
        for passage, entry, score in self._index.search(
            passages.ravel(), np.tile(term_ids, 2), self._rule.min_score
        ):
            row = int(passage_offsets.searchsorted(passage, side="right")) - 1
            candidates[row][int(self._entry_items[entry])].append(
                (int(passage - passage_offsets[row]) * STRIDE, score)
            )
        return candidates

    def _verified(
        self, text_words: np.ndarray, item_index: int, hits: list[tuple[int, float]]
    ) -> Leak | None:
        item_words = self._words[
            self._word_offsets[item_index] : self._word_offsets[item_index + 1]
        ].tolist()
        context_mask = np.zeros(len(text_words), bool)
        for start, _ in hits:
            context_mask[
                max(0, start - len(item_words)) : start + 2 * STRIDE + len(item_words)
            ] = True
        context_words = text_words[context_mask].tolist()
        question_length = self._question_lengths[item_index]
        rule = self._rule
        fields = item_words[:question_length], item_words[question_length:]
        match_counts = [
            count_matched_words(field, context_words, rule.run_words)
            for field in fields
        ]
        if sum(match_counts) < max(
            rule.min_words, min(rule.enough_words, len(item_words) / 2)
        ):
            return None
        overlaps = (
            n / len(field) if field else None
            for n, field in zip(match_counts, fields, strict=True)
        )
        return self._ids[item_index], max(score for _, score in hits), *overlaps


def count_matched_words(
    item_words: list[int], text_words: list[int], ngram_size: int
) -> int:
    """Count the ``item_words`` covered by an n-gram shared with ``text_words``, capping n at ``len(item_words)``."""
    n = min(ngram_size, len(item_words))

    def iter_ngrams(words: list[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(words[shift:] for shift in range(n)), strict=False)

    text_ngrams = set(iter_ngrams(text_words))
    return len(
        {
            start + shift
            for start, ngram in enumerate(iter_ngrams(item_words))
            if ngram in text_ngrams
            for shift in range(n)
        }
    )
