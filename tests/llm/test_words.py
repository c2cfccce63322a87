"""Tests that batched splitting, shingling and tokenisation match processing each text individually."""

from __future__ import annotations

import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from signalloom.llm.batches import (
    split_batches,
    dedup_consecutive_ids,
    rebatch_by_group,
)
from signalloom.llm.tokens import Encoder
from signalloom.llm.words import hash_shingles, split_terms, split_words

FRAGMENTS = [
    "a",
    "Th",
    "é",
    "ж",
    "×",
    "😀",
    "7",
    "'",
    "'s",
    "'ll",
    ".",
    "!",
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\x0b",
]
FRAGMENTS += ["\x1c", "\0", "\x85", "\xa0", " ", "　", "—", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
)
HYPOTHESIS_SETTINGS = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    decoded_words = words.spellings.take(words.codes).to_pylist()
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert [
        decoded_words[start:end] for start, end in pairwise(words.offsets)
    ] == expected


def test_split_terms_lowercases_and_strips_punctuation():
    terms = split_terms(pa.array(["“É-a,” — B!!", "..."]))
    assert (terms.spellings.take(terms.codes).to_pylist(), terms.counts.tolist()) == (
        ["é", "a", "b"],
        [3, 0],
    )


def test_shingles_are_order_sensitive_and_respect_text_boundaries():
    hashes, offsets = hash_shingles(
        split_words(pa.array(["a b c d", "", "B\nC  d", "a b", "b a"])), 3
    )
    assert offsets.tolist() == [0, 2, 2, 3, 4, 5]
    assert hashes[1] == hashes[2] and len(set(hashes.tolist())) == 4


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_full_text_tokenisation(name, monkeypatch):
    monkeypatch.setattr("signalloom.llm.tokens.CACHE_BYTES", 2000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, end_id=9)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @HYPOTHESIS_SETTINGS
    @given(TEXTS)
    def assert_matches_tokenizer(texts):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 9] for text in texts
        ]
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_tokenizer()


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 6), max_size=30).map(sorted), st.integers(1, 9))
def test_grouping_and_deduplication_are_independent_of_batch_boundaries(
    ids, batch_size
):
    input_batch = pa.record_batch(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(["x"] * len(ids), pa.string()),
        }
    )
    batches = list(split_batches([input_batch], size=batch_size))
    regrouped = rebatch_by_group(batches, "doc_id")
    groups = [
        group.tolist()
        for batch, offsets in regrouped
        for group in np.split(batch["doc_id"].to_numpy(), offsets[1:-1])
    ]
    assert groups == [[value] * ids.count(value) for value in sorted(set(ids))]
    assert [
        value
        for batch in dedup_consecutive_ids(batches)
        for value in batch["doc_id"].to_pylist()
    ] == sorted(set(ids))
