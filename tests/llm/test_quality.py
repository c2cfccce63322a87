"""Tests for quality rules, their metrics and the label model that weights their votes."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from signalloom.llm.quality import (
    BASE_MEASURES,
    LabelModel,
    keep_good_documents,
    rate_quality,
)
from signalloom.llm.queries import quality_ratings, read_table
from tests.building import collect_rows
from tests.llm.corpus import documents, make_paragraphs

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\n \n",
    "a",
    "a a a a",
    "x y z x y z\x0bq",
    "😀 é\xa0b\r\n😀 é\xa0b\r\n\n\n<#>",
    "a\na \na",
]


def reference_metrics(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + shift
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for shift in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_for_edge_cases_and_long_texts(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_paragraphs(1, 4000)]),
        (3, "a"),
        (None, "b"),
    ]
    actual = collect_rows(
        rate_quality(documents(spark, rows)), "doc_id", *BASE_MEASURES
    )
    assert Counter(actual) == Counter(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


def test_sample_corpus_metrics_match_reference_and_ratings_match_labels(
    spark, sample_dir
):
    rated_df = quality_ratings(spark, sample_dir).join(
        read_table(spark, sample_dir), "doc_id"
    )
    rows = rated_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id", "left"
    ).collect()
    for row in rows:
        assert tuple(row[name] for name in BASE_MEASURES) == reference_metrics(row.text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert (
        np.mean(
            [
                row.kept == row.quality
                for row in rows
                if row.quality is not None and not row.base_failed
            ]
        )
        > 0.98
    )


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.5])
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((40_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((40_000, 5)) < 0.8)
    model = LabelModel.fit(Counter(map(tuple, votes.tolist())), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.right_on_good, *model.right_on_bad] == pytest.approx(
        [*accuracies, *accuracies], abs=0.02
    )
    # One reliable rule outweighs two unreliable ones, whichever way it votes.
    assert (
        model.probability((1, 0, 0, -1, -1)) > 0.5 > model.probability((-1, 0, 0, 1, 1))
    )


def test_filter_drops_low_quality_documents_and_preserves_columns(spark):
    good_rows = [(seed, make_paragraphs(seed, 8)) for seed in range(30)]
    bad_rows = [
        (100, good_rows[0][1].replace(" ", " | ")),
        (101, good_rows[1][1].replace(" ", "### ")),
        (102, None),
        (103, "Short."),
    ]
    filtered_df = keep_good_documents(
        documents(spark, [*good_rows, good_rows[0], *bad_rows])
    )
    assert sorted(filtered_df.collect()) == sorted(
        documents(spark, [*good_rows, good_rows[0]]).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert rate_quality(documents(spark, [])).collect() == []
