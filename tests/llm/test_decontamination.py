"""Tests that BM25 retrieval finds every match above its threshold, and that only contaminated texts are flagged."""

from __future__ import annotations

import math

import numpy as np
import pytest

from signalloom.llm.batches import lengths_to_offsets
from signalloom.llm.bm25 import K1, B, Bm25Index
from signalloom.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    split_items,
)
from signalloom.llm.queries import benchmark_leaks, read_table
from signalloom.llm.words import mix64
from signalloom.session import create_small_df
from tests.building import get_physical_plan, collect_rows
from tests.llm.corpus import documents, make_text, with_clashing_columns


def items(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "item_id BIGINT, question STRING, answer STRING")
    )


def reference_scores(entries: list[list[int]], query: set[int]) -> list[float]:
    mean_length = sum(map(len, entries)) / len(entries)
    scores = []
    for entry in entries:
        weights = {}
        for term in set(entry):
            doc_freq = sum(term in other for other in entries)
            term_freq = entry.count(term)
            saturation = (
                term_freq
                * (K1 + 1)
                / (term_freq + K1 * (1 - B + B * len(entry) / mean_length))
            )
            weights[term] = (
                math.log(1 + (len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
                * saturation
            )
        scores.append(
            sum(weights[term] for term in query & weights.keys())
            / sum(weights.values())
        )
    return scores


@pytest.mark.parametrize("threshold", [0.05, 0.35, 0.8])
def test_block_max_wand_matches_exhaustive_scoring(threshold, monkeypatch):
    monkeypatch.setattr("signalloom.llm.bm25.CELLS_PER_STEP", 200)
    rng = np.random.default_rng(0)
    vocabulary = mix64(np.arange(1, 81, dtype=np.uint64))
    entries = [
        vocabulary[rng.zipf(1.3, rng.integers(1, 12)) % 60].tolist() for _ in range(50)
    ]
    queries = rng.choice(vocabulary, (30, 20))
    index = Bm25Index(
        np.array(sum(entries, []), np.uint64),
        lengths_to_offsets(list(map(len, entries))),
        full_terms=99,
    )
    positions, term_ids = index.known(queries.ravel())
    assert sorted(index.search(positions // 20, term_ids, threshold)) == [
        (query_id, entry_id, pytest.approx(score))
        for query_id, query in enumerate(queries.tolist())
        for entry_id, score in enumerate(reference_scores(entries, set(query)))
        if score >= threshold
    ]


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, sample_dir
):
    benchmark = collect_rows(read_table(spark, sample_dir, "benchmark"), "text")
    texts = [
        (doc_id, text.lower())
        for doc_id, text in collect_rows(
            read_table(spark, sample_dir), "doc_id", "text"
        )
    ]
    expected = [
        (doc_id, any(item.lower() in text for (item,) in benchmark))
        for doc_id, text in texts
    ]
    assert any(contaminated for _, contaminated in expected)
    assert (
        collect_rows(benchmark_leaks(spark, sample_dir), "doc_id", "contaminated")
        == expected
    )


@pytest.mark.parametrize("index_bytes", [2000, 1 << 20])
def test_finds_leaks_at_any_position_and_reports_overlaps(spark, index_bytes):
    question = make_text(1, 20)
    answer = make_text(2, 3)
    long_question = make_text(3, 500)
    benchmark = items(
        spark,
        [
            (1, question, answer),
            (1, question, answer),
            (2, long_question, None),
            (3, None, None),
        ],
    )
    texts = [
        f"{make_text(4, offset)} {question}? {answer} {make_text(5, 70)}"
        for offset in range(140)
    ]
    texts += [
        f"{make_text(6, 50_000)} “{question.replace(' ', ', ').replace('a', 'A')}” Answer: {answer}"
    ]
    texts += [
        question,
        f"{make_text(7, 90)} {' '.join(long_question.split()[100:150])}",
    ]
    texts += [
        " ".join(reversed(question.split())),
        " ".join(question.split()[:7]),
        answer,
    ]
    result_df = find_leaks(
        documents(spark, enumerate(texts)), benchmark, LeakRule(index_bytes=index_bytes)
    )
    assert [
        [(leak[0], *leak[2:]) for leak in leaks]
        for *_, leaks in collect_rows(result_df)
    ] == [
        *[[(1, 1.0, 1.0)]] * 141,
        [(1, 1.0, 0.0)],
        [(2, 0.1, None)],
        *[[]] * 3,
    ]


def test_filtering_preserves_edge_case_rows_and_all_columns_without_shuffle(spark):
    clean_rows = [(None, "a"), (1, None), (2, ""), (3, "b"), (3, "b")]
    leak = make_text(1, 20)
    filtered_df = drop_contaminated(
        documents(spark, [*clean_rows, (None, leak), (3, leak)]),
        items(spark, [(None, leak, None)]),
    )
    assert filtered_df.collect() == documents(spark, clean_rows).collect()
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_sharded_index_drops_leaks_without_python_udf_in_result_plan(spark, any_size):
    leaks = [make_text(seed, 20) for seed in range(6)]
    clean_rows = [(None, "a"), (1, None), (2, ""), (3, "b"), (3, "b")]
    docs = documents(
        spark, [*clean_rows, *enumerate(leaks), *[(None, " ".join(leaks))] * 30]
    )
    benchmark = items(
        spark, [(item_id, leak, None) for item_id, leak in enumerate(leaks)]
    )
    filtered_df = drop_contaminated(docs, benchmark, LeakRule(index_bytes=600))
    assert sorted(filtered_df.collect(), key=repr) == sorted(
        documents(spark, clean_rows).collect(), key=repr
    )
    assert "Python" not in get_physical_plan(filtered_df)


def test_scores_do_not_depend_on_the_number_of_indexes(spark):
    questions = [
        f"{make_text(seed % 3, 9)} {make_text(seed + 10, 4 + 7 * seed)}"
        for seed in range(12)
    ]
    benchmark = items(
        spark,
        [
            (item_id, question, None)
            for item_id, question in enumerate([*questions, None])
        ],
    )
    docs = documents(
        spark,
        enumerate(
            " ".join(text.split()[:n]) for text in questions for n in (10, 13, 20)
        ),
    )
    single_index_rows = collect_rows(find_leaks(docs, benchmark))
    assert any(contaminated for _, contaminated, _ in single_index_rows)
    assert (
        collect_rows(find_leaks(docs, benchmark, LeakRule(index_bytes=1000)))
        == single_index_rows
    )


def test_empty_inputs_produce_no_leaks(spark):
    assert (
        find_leaks(documents(spark, []), items(spark, [(1, "a b", "c")])).collect()
        == []
    )
    assert collect_rows(
        find_leaks(documents(spark, [(1, "a b c")]), items(spark, []))
    ) == [(1, False, [])]


def test_split_items_uses_last_of_multiple_sentences_as_answer(spark):
    benchmark = create_small_df(
        spark,
        enumerate(["É😀. B?\nC. ", "Only one.", None]),
        "item_id BIGINT, text STRING",
    )
    assert collect_rows(split_items(benchmark)) == [
        (0, "É😀. B?\n", "C. "),
        (1, "Only one.", ""),
        (2, "", ""),
    ]
