"""Tests for compact windows and passage deduplication."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalloom.llm import passages
from signalloom.llm.batches import lengths_to_offsets
from signalloom.llm.compact_windows import (
    compact_windows,
    overlap_mask,
    start_intervals,
)
from signalloom.llm.passages import dedup_passages, find_similar_spans
from signalloom.llm.queries import deduplicated_passages, read_table
from tests.building import collect_rows
from tests.llm.corpus import documents, replace_random_words, make_text

HYPOTHESIS_SETTINGS = settings(deadline=None, derandomize=True, database=None)


def word_ngrams(text: str, length: int) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    }


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.lists(st.integers(0, 5), max_size=25), max_size=4), st.integers(1, 6)
)
def test_each_long_span_maps_to_one_window_with_same_minimum(texts, min_length):
    values = np.array(sum(texts, []), np.uint64)
    offsets = lengths_to_offsets([len(text) for text in texts])
    windows = compact_windows(values << 32, offsets, min_length)
    (left, centre, right), (first, last) = windows, start_intervals(windows, min_length)
    for doc_start, doc_end in pairwise(offsets):
        for start in range(doc_start, doc_end - min_length + 1):
            assert ((first <= start) & (start <= last)).sum() == 1
            for stop in range(start + min_length, doc_end + 1):
                (min_index,) = centre[
                    (left <= start)
                    & (start <= centre)
                    & (centre < stop)
                    & (stop <= right)
                ]
                assert values[min_index] == values[start:stop].min()


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 6)), min_size=1, max_size=15),
    st.integers(1, 4),
)
def test_overlap_mask_matches_brute_force(intervals, min_depth):
    ranges = [range(start, start + width + 1) for start, width in intervals]
    expected = [
        any(sum(point in other for other in ranges) >= min_depth for point in interval)
        for interval in ranges
    ]
    starts, widths = np.array(intervals).T
    assert overlap_mask(starts, starts + widths, min_depth).tolist() == expected


def test_non_adjacent_source_passages_are_verified_separately():
    source = np.arange(400)
    spans = list(
        find_similar_spans(np.r_[source[:50], source[300:350]], source, 46, 0.8)
    )
    assert {
        position for start, end, _ in spans for position in range(start, end)
    } == set(range(100))


def test_removes_exact_and_near_duplicates_but_keeps_short_passages(spark, any_size):
    min_length_passage = make_text(1, 50)
    long_passage = make_text(2, 200)
    short_passage = make_text(3, 49)
    source = f"{make_text(4, 30)} {min_length_passage} {make_text(5, 30)} {long_passage} {make_text(6, 30)} {short_passage}"
    duplicates = [min_length_passage] * 40 + [
        long_passage.replace(" ", " inserted ", 100).replace(" inserted ", " ", 99),
        short_passage,
    ]
    texts = [
        f"é{doc_id} {duplicate}\nend{doc_id}"
        for doc_id, duplicate in enumerate(duplicates, start=1)
    ]
    first, *deduped_rows, last = sorted(
        dedup_passages(documents(spark, enumerate([source, *texts]))).collect()
    )

    assert (first.text, first.passages, last.text, last.passages) == (
        source,
        [],
        texts[-1],
        [],
    )
    for row, duplicate in zip(deduped_rows, duplicates, strict=False):
        (passage,) = row.passages
        assert (row.text, row.n_removed_words) == (
            f"é{row.doc_id} end{row.doc_id}",
            len(duplicate.split()),
        )
        assert texts[row.doc_id - 1][passage.start : passage.end] == f"{duplicate}\n"
        assert passage.source_id == 0 and (passage.similarity == 1) == (
            duplicate == min_length_passage
        )


def test_sample_corpus_duplicates_are_within_brute_force_bounds(spark, sample_dir):
    flagged_ids = {
        row.doc_id
        for row in deduplicated_passages(spark, sample_dir)
        .where("has_repeats")
        .collect()
    }
    duplicate_ids = {}
    for length in (50, 15):
        seen, duplicate_ids[length] = set(), set()
        for doc_id, text in collect_rows(
            read_table(spark, sample_dir), "doc_id", "text"
        ):
            ngram_hashes = set(map(hash, word_ngrams(text, length)))
            duplicate_ids[length] |= {doc_id} if ngram_hashes & seen else set()
            seen |= ngram_hashes
    assert duplicate_ids[50] and duplicate_ids[50] <= flagged_ids <= duplicate_ids[15]


def test_finds_duplicate_when_all_shingles_first_occur_in_other_documents(spark):
    words = make_text(1, 60).split()
    partial_matches = [
        f"{make_text(start + 10, 50)} {' '.join(words[start : start + 12])} {make_text(start + 90, 50)}"
        for start in range(50)
    ]
    texts = [*partial_matches, f"first {' '.join(words)}", f"second {' '.join(words)}"]
    actual = collect_rows(
        dedup_passages(documents(spark, enumerate(texts))), "doc_id", "text"
    )
    assert actual == list(enumerate([*texts[:-1], "second "]))


def make_passage_variants(n_passages: int) -> list[str]:
    """Return three lower-similarity variants, the original and a near duplicate of each passage, in that order."""
    texts = []
    for seed in range(0, 10 * n_passages, 10):
        passage = make_text(seed, 60)
        texts += [
            *(replace_random_words(passage, seed + offset, 3) for offset in (1, 2, 3)),
            passage,
            replace_random_words(passage, seed + 4, 1),
        ]
    return texts


def reference_near_duplicates(texts: list[str], threshold: float) -> set[int]:
    """Return the indices of texts with a 50-word span similar to a 50-word span of an earlier text.

    The span's first and last shingles must both occur in the earlier text.
    """
    shingles = [
        list(zip(*(text.split()[shift:] for shift in range(5)), strict=False))
        for text in texts
    ]
    shingle_sets = list(map(set, shingles))
    duplicate_ids = set()
    for doc_id, doc_shingles in enumerate(shingles):
        for source_id in (
            index
            for index in range(doc_id)
            if shingle_sets[index] & shingle_sets[doc_id]
        ):
            source_spans = [
                set(shingles[source_id][start : start + 46])
                for start in range(len(shingles[source_id]) - 45)
            ]
            starts = [
                start
                for start in range(len(doc_shingles) - 45)
                if {doc_shingles[start], doc_shingles[start + 45]}
                <= shingle_sets[source_id]
            ]
            spans = [set(doc_shingles[start : start + 46]) for start in starts]
            if any(
                len(span & other) / len(span | other) >= threshold
                for span in spans
                for other in source_spans
            ):
                duplicate_ids.add(doc_id)
    return duplicate_ids


@pytest.mark.parametrize("tile_side", [2, 4096])
def test_finds_near_duplicates_preceded_by_less_similar_variants(
    spark, monkeypatch, tile_side
):
    monkeypatch.setattr("signalloom.llm.passages.TILE_SIDE", tile_side)
    texts = make_passage_variants(60)
    deduped_rows = (
        dedup_passages(documents(spark, enumerate(texts)))
        .where("n_removed_words > 0")
        .collect()
    )
    assert (
        set(range(4, len(texts), 5))
        <= reference_near_duplicates(texts, 0.8)
        <= {row.doc_id for row in deduped_rows}
    )
    for row in deduped_rows:
        for start, end, source_id, similarity in row.passages:
            shingles = word_ngrams(texts[row.doc_id][start:end], 5)
            assert (
                source_id < row.doc_id
                and len(shingles & word_ngrams(texts[source_id], 5)) / len(shingles)
                >= similarity
                >= 0.8
            )


def test_candidate_pairs_exclude_windows_that_cannot_be_query_or_source(
    spark, as_if_huge, monkeypatch
):
    staged_dfs = []
    original_written = passages.written
    monkeypatch.setattr(
        passages,
        "written",
        lambda df: staged_dfs.append(original_written(df)) or staged_dfs[-1],
    )
    variants = make_passage_variants(8)
    originals = [make_text(seed, 200) for seed in range(100, 105)]
    unique_texts = [*originals, f"{make_text(200, 60)} " * 3]
    duplicates = [*originals, *originals]
    deduped_df = dedup_passages(
        documents(spark, enumerate([*variants, *unique_texts, *duplicates]))
    )
    texts = [text for _, text in collect_rows(deduped_df, "doc_id", "text")]

    assert all(
        texts[doc_id] != variants[doc_id]
        for doc_id in reference_near_duplicates(variants, 0.8)
    )
    assert texts[len(variants) :] == unique_texts + [""] * len(duplicates)
    (candidate_pairs_df,) = (
        df for df in staged_dfs if {"doc_id", "partner"} <= set(df.columns)
    )
    assert max(row.doc_id for row in candidate_pairs_df.collect()) < len(variants)


def find_duplicates_in_tile(windows: list[np.ndarray]) -> set[tuple[int, int]]:
    """Return (window index, position) for each duplicate token, using every window as both query and source."""
    common_fields = {"tile": 0, "text_hash": 0, "origin": 0, "offers": True}
    rows = [
        common_fields
        | {
            "doc_id": doc_id,
            "shingles": tokens.astype(np.uint32).tobytes(),
            "fresh": b"\1" * len(tokens),
        }
        for doc_id, tokens in enumerate(windows)
    ]
    (matches,) = passages._PassageSearch(1, 46, 0.8, 6, 2).further_findings(
        [pa.RecordBatch.from_pylist(rows)]
    )
    return {
        (row["doc_id"], position)
        for row in matches.to_pylist()
        for position in range(row["start"], row["end"])
    }


def test_skips_pairwise_comparison_of_windows_sharing_only_one_repeated_shingle(
    monkeypatch,
):
    compared_pairs = []
    best_similarity = passages._best_similarity
    monkeypatch.setattr(
        passages,
        "_best_similarity",
        lambda *pair: compared_pairs.append(pair) or best_similarity(*pair),
    )
    windows = [
        np.r_[np.zeros(40), 4 * index + np.arange(1, 5), np.zeros(40)]
        for index in range(40)
    ]
    assert find_duplicates_in_tile([*windows, windows[7]]) == {
        (40, position) for position in range(84)
    }
    assert len(compared_pairs) <= len(windows)


@pytest.mark.parametrize(
    "passage", [np.arange(93), np.arange(93) % 20, np.arange(93) // 9]
)
def test_tile_search_matches_brute_force(monkeypatch, passage):
    monkeypatch.setattr(passages, "FIRST_LOOK", 2)
    monkeypatch.setattr(passages, "COMMON", 4)
    rng = np.random.default_rng(1)
    windows = [passage.copy() for _ in range(50)]
    for tokens in windows:
        for position in rng.integers(0, 88, 4):
            tokens[position : position + 5] = 100 * rng.integers(1, 4) + np.arange(
                position, position + 5
            )
    expected = {
        (doc_id, position)
        for doc_id, tokens in enumerate(windows)
        for source in windows[:doc_id]
        for start, end, _ in find_similar_spans(tokens, source, 46, 0.8)
        for position in range(start, end)
    }
    assert expected and find_duplicates_in_tile(windows) == expected


def test_handles_edge_case_rows(spark):
    long_text = make_text(1, 60_000)
    repetitive_text = "la " * 5000
    rows = [
        (1, long_text),
        (1, long_text),
        (2, replace_random_words(long_text, 1, 20)),
        (None, long_text),
        (3, None),
        (4, ""),
        (5, repetitive_text),
        (6, repetitive_text),
    ]
    actual = collect_rows(
        dedup_passages(documents(spark, [*rows, (5, "other")])), "doc_id", "text"
    )
    assert actual == [
        (1, long_text),
        (1, long_text),
        (2, ""),
        (3, ""),
        (4, ""),
        (5, repetitive_text),
        (5, "other"),
        (6, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_passages(documents(spark, [])).collect() == []
