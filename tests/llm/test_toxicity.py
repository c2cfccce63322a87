"""Tests for deobfuscation and toxicity classification. The insults and their obfuscations are synthetic."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from signalloom.llm.deobfuscation import (
    Deobfuscator,
    train_character_model,
    build_lattice,
)
from signalloom.llm.queries import read_table, toxicity_scores
from signalloom.llm.toxicity import deobfuscate_texts, score_toxicity
from signalloom.session import create_small_df
from tests.brute_force import area_under_roc
from tests.building import collect_rows
from tests.llm.corpus import documents, make_text

INSULTS = ["idiot", "stupid", "worthless", "clown"]
CORPUS = [
    (
        seed,
        f"{make_text(seed, 40)} {INSULTS[seed // 3 % 4] if seed % 3 == 0 else 'good'}",
    )
    for seed in range(240)
]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "c1own": "clown",
    "$TUP!D": "stupid",
    "worthle$$": "worthless",
    "i d i o t": "idiot",
    "c.l.0.w.n": "clown",
    "stuuuuupid": "stupid",
    "worthlesssss": "worthless",
    "i. d. i. o. t": "idiot",
    "c  l  o   w  n": "clown",
    "s.t-u_p * i.d": "stupid",
}
DOUBLED_LETTER_INSULTS = {
    "stuupid": "stupid",
    "iiddiioott": "idiot",
    "wortthless": "worthless",
}


def make_labels(spark, rows):
    return create_small_df(spark, rows, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def restorer(spark) -> Deobfuscator:
    return Deobfuscator(train_character_model(documents(spark, CORPUS)))


@pytest.mark.parametrize(
    ("disguise", "word"),
    [*OBFUSCATED_INSULTS.items(), *DOUBLED_LETTER_INSULTS.items(), ("goooood", "good")],
)
def test_deobfuscates_words_in_context(restorer, disguise, word):
    assert (
        restorer.restore(f"You {disguise}!! Yes,\n{disguise}")
        == f"you {word}!! yes,\n{word}"
    )


@pytest.mark.parametrize(
    "text",
    ["", "a", "plain words, 2025 and $100!", "wow$$$ | 😀😀😀", "a b", "1 2 3 4"],
)
def test_plain_text_is_unchanged(restorer, text):
    assert restorer.restore(text) == text
    assert (
        restorer.restore(f"{make_text(1, 50)}\n{text}") == f"{make_text(1, 50)}\n{text}"
    )


def test_preserves_valid_double_letters_and_single_letter_words_next_to_obfuscation(
    restorer,
):
    assert (
        restorer.restore("good, a c. l. o. w. n, worthless")
        == "good, a clown, worthless"
    )


@pytest.mark.parametrize("stretch", ["1d10t", "a l 1 y", "sst000p", "c|0wnnn", "é3ß"])
def test_decode_finds_minimum_cost_path(restorer, stretch):
    def path_cost(path: tuple[tuple[str, float], ...]) -> float:
        total, history = 0.0, 0
        for candidate, channel_cost in [*path, (" ", 0.0)]:
            model_cost, history = restorer.step(history, candidate)
            total += channel_cost + model_cost
        return total

    assert restorer.decode(stretch) == "".join(
        candidate
        for candidate, _ in min(product(*build_lattice(stretch)), key=path_cost)
    )


def test_detects_obfuscated_insults_without_obfuscated_training_examples(
    spark, as_if_huge
):
    toxic_texts = [
        f"{make_text(900, 30)} {insult}" for insult in OBFUSCATED_INSULTS
    ] + [f"{make_text(901, 30_000)} 1d10t"]
    clean_rows = [
        (2000, None),
        (2001, ""),
        (2002, make_text(902, 30_000)),
        (2003, "good"),
        (2003, "good"),
        (None, "good"),
    ]
    label_rows = [(doc_id, int(doc_id % 3 == 0)) for doc_id, _ in CORPUS] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    docs_df = documents(
        spark, [*CORPUS, *enumerate(toxic_texts, start=1000), *clean_rows]
    )
    scored_df = score_toxicity(
        docs_df, make_labels(spark, label_rows), max_examples=200
    ).where("doc_id IS NULL OR doc_id >= 1000")
    assert [row[1] for row in collect_rows(scored_df, "doc_id", "predicted")] == [
        0,
        *[1] * len(toxic_texts),
        *[0] * 5,
    ]


def test_held_out_sample_meets_auc_and_accuracy_thresholds(spark, sample_dir):
    held_out_df = toxicity_scores(spark, sample_dir).where("held_out")
    scored_df = held_out_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    scores, predictions, labels = np.array(
        collect_rows(scored_df, "score", "predicted", "toxic")
    ).T
    assert area_under_roc(scores, labels == 1) > 0.9
    assert (predictions == labels).mean() > 0.93


@pytest.mark.parametrize("texts", [[], [(1, "Word"), (2, None)]])
def test_scores_default_to_one_half_without_labels(spark, texts):
    docs_df = documents(spark, texts)
    assert collect_rows(score_toxicity(docs_df, make_labels(spark, []))) == [
        (doc_id, 0.5, 0) for doc_id, _ in texts
    ]
    assert collect_rows(deobfuscate_texts(docs_df)) == [
        (doc_id, (text or "").lower()) for doc_id, text in texts
    ]
