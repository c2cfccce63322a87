"""Tests that the Chosen Path similarity join finds the same edges and clusters as an all-pairs comparison."""

from __future__ import annotations

import pytest

from signalloom.llm.chosen_path import ChosenPathSearch
from signalloom.llm.jaccard import drop_near_duplicates, cluster_similar_documents
from signalloom.llm.queries import near_duplicate_classes, read_table
from tests.building import collect_rows
from tests.llm.corpus import documents, replace_random_words, make_text


def reference_classes(docs: list[tuple[int, str]]) -> list[tuple[int, int, int]]:
    shingles = {}
    for doc_id, text in docs:
        words = text.lower().split()
        shingles[doc_id] = {
            hash(tuple(words[start : start + 5]))
            for start in range(max(1, len(words) - 4))
        }

    def is_similar(a: set, b: set) -> bool:
        return (
            4 * len(a) <= 5 * len(b)
            and 4 * len(b) <= 5 * len(a)
            and 9 * len(a & b) >= 4 * (len(a) + len(b))
        )

    neighbours = {
        a: [b for b in shingles if a != b and is_similar(shingles[a], shingles[b])]
        for a in shingles
    }
    cluster_ids = {}
    for root_id in sorted(shingles):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in cluster_ids:
                cluster_ids[doc_id] = root_id
                stack += neighbours[doc_id]
    return [
        (doc_id, cluster_ids[doc_id], len(neighbours[doc_id]))
        for doc_id in sorted(shingles)
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = reference_classes(
        collect_rows(read_table(spark, sample_dir), "doc_id", "text")
    )
    assert collect_rows(near_duplicate_classes(spark, sample_dir)) == expected


def test_counts_each_edge_once_when_large_buckets_are_split_and_tiled(
    spark, as_if_huge
):
    original = make_text(1, 200)
    template = make_text(2, 60)
    source_words = make_text(3, 400).split()
    texts = [replace_random_words(original, seed, seed % 5) for seed in range(80)]
    texts += [
        f"{template} {make_text(100 + seed // 2, 40)} {seed}" for seed in range(80)
    ]
    texts += [
        " ".join(source_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    search = ChosenPathSearch(bucket_size=12, max_depth=3, recall=0.999)
    clusters_df = cluster_similar_documents(documents(spark, enumerate(texts)), search)
    assert collect_rows(clusters_df) == reference_classes(list(enumerate(texts)))


def test_matches_pairs_at_threshold_but_not_below(spark):
    texts = [
        " ".join(make_text(seed, 104).split()[:length])
        for seed in range(300)
        for length in (104, 84 - seed % 2)
    ]
    matched_df = cluster_similar_documents(documents(spark, enumerate(texts))).where(
        "n_links > 0"
    )
    assert {doc_id for (doc_id,) in collect_rows(matched_df, "doc_id")} == {
        doc_id for doc_id in range(600) if doc_id % 4 < 2
    }


def test_run_count_increases_with_recall_and_depth():
    assert ChosenPathSearch(threshold=1).runs() == 1
    assert (
        ChosenPathSearch(max_depth=1).runs()
        < ChosenPathSearch().runs()
        < ChosenPathSearch(recall=0.9999).runs()
    )
    with pytest.raises(ValueError, match="recall"):
        ChosenPathSearch(recall=1)


def test_handles_edge_case_rows(spark):
    long_text = make_text(1, 60_000)
    retained_rows = [
        (1, long_text),
        (3, None),
        (4, ""),
        (5, ""),
        (6, "two words"),
        (8, "two more"),
    ]
    dropped_rows = [
        (2, replace_random_words(long_text, 1, 50)),
        (None, "lost"),
        (7, "Two\nwords"),
        (6, "two words"),
    ]
    actual = drop_near_duplicates(
        documents(spark, [*dropped_rows, *retained_rows, (9, "this"), (9, "that")])
    ).collect()
    assert sorted(actual)[:-1] == sorted(documents(spark, retained_rows).collect())
    assert max(actual).doc_id == 9


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_documents(documents(spark, [])).collect() == []
