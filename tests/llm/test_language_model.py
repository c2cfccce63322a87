"""Tests for language model normalisation, training and token counts."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from signalloom.llm.language_model import LEARNING_RATES, score_documents
from signalloom.llm.log_bilinear import LogBilinear
from signalloom.llm.queries import language_model_scores, read_table
from tests.building import collect_rows
from tests.llm.corpus import documents, make_text

COUNT_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


def reference_counts(rows: list[tuple[int | None, bool, str | None]]) -> list[tuple]:
    tokenised = [
        (doc_id, held_out, [*(text or "").encode().lower().split(), None])
        for doc_id, held_out, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenised if not held_out for token in tokens
    )
    total, results = counts.total(), []
    for doc_id, held_out, tokens in tokenised:
        base_score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        results.append(
            (
                doc_id,
                held_out,
                len(tokens),
                n_known,
                total,
                pytest.approx(base_score, rel=1e-10, abs=1e-9),
            )
        )
    return results


def test_model_learns_next_token_and_probabilities_sum_to_one():
    symbols = np.tile(np.array([1, 2, 3, 4, 5, 6, 7, 0], np.uint16), 4000)
    model = LogBilinear.untrained(np.full(8, 1 / 8), 8).trained(
        symbols, rate=LEARNING_RATES[0], seed=0
    )
    normalisers = model.log_normalisers()
    assert np.exp(model.log_probabilities(symbols[:8], normalisers)).min() > 0.8
    for history in ([0, 0], [2, 3], [7, 1]):
        log_probs = [
            model.log_probabilities(np.array([*history, symbol]), normalisers)[-1]
            for symbol in range(8)
        ]
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_sample_corpus_counts_match_reference_and_held_out_scores_beat_unigram_baseline(
    spark, sample_dir
):
    texts = collect_rows(read_table(spark, sample_dir), "doc_id", "text")
    scored_rows = sorted(language_model_scores(spark, sample_dir).collect())
    expected = reference_counts(
        [
            (doc_id, zlib.crc32(str(doc_id).encode()) % 10 == 0, text)
            for doc_id, text in texts
        ]
    )
    assert [
        tuple(row[name] for name in COUNT_COLUMNS) for row in scored_rows
    ] == expected
    held_out = [row for row in scored_rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.2 * sum(
        row.n_tokens for row in held_out
    )


def test_edge_case_scores_are_independent_of_partitioning_and_broadcast_limit(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr("signalloom.llm.language_model.SHARD_TOKENS", 3000)
    texts = [
        (None, "a"),
        (1, None),
        (2, ""),
        (3, "É é A\xa0a"),
        (3, "É é A\xa0a"),
        (4, make_text(1, 20_000)),
    ]
    texts += [(seed, make_text(seed, 200)) for seed in range(5, 30)]
    docs_df = documents(spark, texts)
    held_out = col("doc_id") > 25
    small_broadcast_df = score_documents(
        docs_df, held_out, model_words=10, broadcast_words=40
    )
    repartitioned_df = score_documents(docs_df.repartition(2), held_out, model_words=10)
    assert collect_rows(small_broadcast_df, *COUNT_COLUMNS) == reference_counts(
        [(doc_id, (doc_id or 0) > 25, text) for doc_id, text in texts]
    )
    assert np.ravel(collect_rows(small_broadcast_df, "score")) == pytest.approx(
        np.ravel(collect_rows(repartitioned_df, "score")), rel=1e-5
    )


@pytest.mark.parametrize("texts", [[], [(1, "a b"), (2, None)]])
def test_scores_are_defined_without_training_rows(spark, texts):
    scored_df = score_documents(documents(spark, texts), held_out=lit(True)).where(
        "score BETWEEN -10 AND -1"
    )
    assert collect_rows(scored_df, *COUNT_COLUMNS) == reference_counts(
        [(doc_id, True, text) for doc_id, text in texts]
    )
