"""Batch encoding of texts to token ids."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from signalloom.llm.batches import pack_binary, unpack_binary
from signalloom.llm.words import WHITESPACE, byte_mask

TOKEN_TYPE = "<u4"
# Bytes of text to encode per batch.
ENCODE_BYTES = 4 << 20
CACHE_BYTES = 40 << 20

# Every whitespace character starts with one of these bytes in UTF-8.
WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
# Runs of Latin, Greek or Cyrillic letters, which a byte-level tokenizer treats as one word in any Unicode version.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a ``tokenizers`` JSON file so that executors don't need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """A tokenizer wrapper that caches repeated words while producing the same ids as encoding whole texts.

    A byte-level tokenizer splits its input into words before merging bytes. Texts are split at guaranteed
    word boundaries, and each segment's token ids are cached. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._splits_words = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(token.strip().isalpha() for token in self._added)
        )
        # The byte-level model maps printable bytes to themselves and the rest to characters starting at U+0100.
        unprintable = sorted(
            set(range(256)) - set(map(ord, pre_tokenizers.ByteLevel.alphabet()))
        )
        self._byte_chars = np.arange(256, dtype="<u2")
        self._byte_chars[unprintable] = 256 + np.arange(len(unprintable))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and token counts including that id."""
        data, bounds = unpack_binary(texts)
        split_points = self._cuts(texts, data.tobytes(), bounds)
        segments = pack_binary(data, split_points, pa.string()).dictionary_encode()
        ids, offsets = unpack_binary(
            self._ids_of(segments.dictionary).take(segments.indices), TOKEN_TYPE
        )
        text_offsets = offsets[np.searchsorted(split_points, bounds)]
        return np.insert(ids, text_offsets[1:], self._end_id), np.diff(text_offsets) + 1

    def _cuts(self, texts: pa.Array, raw: bytes, bounds: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split texts into segments.

        Splits fall before the last character of a whitespace run, after that character if it is a newline,
        and between a letter and the punctuation that follows it.
        """
        is_split = np.zeros(len(raw) + 1, bool)
        if self._splits_words:
            is_split[:-2] = (
                byte_mask(raw, WHITESPACE.encode())[:-1]
                & ~byte_mask(raw, WHITESPACE_LEAD_BYTES)[1:]
            )
            is_split[1:] |= is_split[:-1] & byte_mask(raw, b"\n")
            after_letter = byte_mask(raw, string.ascii_letters.encode())[:-1]
            is_split[1:-1] |= (
                after_letter & byte_mask(raw, string.punctuation.encode())[1:]
            )
            for token in (token for token in self._added if token.encode() in raw):
                for row in np.flatnonzero(pc.match_substring(texts, token)):
                    is_split[bounds[row] : bounds[row + 1]] = False
        is_split[bounds] = True
        return np.flatnonzero(is_split)

    def _ids_of(self, unique_segments: pa.Array) -> pa.Array:
        while (
            len(self._pieces) and self._pieces.nbytes + self._ids.nbytes > CACHE_BYTES
        ):
            # Frequent segments tend to be cached early, so evict the newest entries.
            retained = slice(len(self._pieces) * 3 // 4)
            self._pieces, self._ids = self._pieces[retained], self._ids[retained]
        matches = pc.index_in(self._pieces, value_set=unique_segments)
        cache_indices = np.full(len(unique_segments), -1)
        cache_indices[matches.drop_null()] = np.flatnonzero(matches.is_valid())

        misses = np.flatnonzero(cache_indices < 0)
        is_word = (
            np.asarray(
                pc.match_substring_regex(
                    unique_segments.take(misses), PLAIN_WORD_PATTERN
                )
            )
            & self._splits_words
        )
        words = unique_segments.take(misses[is_word])
        other_segments = unique_segments.take(misses[~is_word])
        cache_indices[np.append(misses[is_word], misses[~is_word])] = len(
            self._pieces
        ) + np.arange(len(misses))
        ids, offsets = array("I"), array("q", [0])
        for segment_ids in chain(
            self._word_ids(words), map(self._text_ids, other_segments.to_pylist())
        ):
            ids.fromlist(segment_ids)
            offsets.append(len(ids))
        self._pieces = pa.concat_arrays([self._pieces, words, other_segments])
        self._ids = pa.concat_arrays(
            [self._ids, pack_binary(np.asarray(ids, TOKEN_TYPE), np.asarray(offsets))]
        )
        return self._ids.take(cache_indices)

    def _word_ids(self, words: pa.Array) -> Iterator[list[int]]:
        """Encode single words directly with the tokenizer's model, several times faster than the full pipeline."""
        data, offsets = unpack_binary(words)
        mapped_text = self._byte_chars[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        return (
            [token.id for token in tokenize(mapped_text[start:end])]
            for start, end in pairwise(offsets.tolist())
        )

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids
