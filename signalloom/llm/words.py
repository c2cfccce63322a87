"""Tokenize batches of texts into words and word shingles, stored as flat arrays."""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from signalloom.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)

WHITESPACE = " \t\n\v\f\r"
# Typographic quotation marks, dashes, the ellipsis, and inverted exclamation and question marks.
UNICODE_PUNCTUATION = "‘’‚“”„«»–—…¡¿"

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts.

    Attributes:
        spellings: The vocabulary, which lets each word be processed once rather than per occurrence.
        codes: The index of each word in ``spellings``.
        offsets: Text ``i`` contains the words in the range ``offsets[i]:offsets[i + 1]``.
        starts: The byte offset of each word in the concatenated texts.
    """

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def split_words(texts: pa.Array, separators: str = WHITESPACE) -> Words:
    """Split texts on runs of ASCII separators."""
    data, text_offsets = unpack_binary(texts)
    raw = data.tobytes()
    is_word_byte = ~byte_mask(raw, separators.encode())
    is_boundary = np.ones(len(raw) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    lengths = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1 - starts
    word_bytes = np.frombuffer(raw.translate(None, separators.encode()), np.uint8)
    encoded = pack_binary(
        word_bytes, lengths_to_offsets(lengths), pa.string()
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        starts,
    )


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase words without punctuation. The vocabulary may contain duplicates."""
    words = split_words(texts, WHITESPACE + string.punctuation)
    vocab = pc.utf8_trim(pc.utf8_lower(words.spellings), UNICODE_PUNCTUATION)
    is_word = pc.binary_length(vocab).to_numpy() > 0
    if is_word.all():
        return replace(words, spellings=vocab)
    valid_indices = np.flatnonzero(is_word[words.codes])
    return Words(
        vocab,
        words.codes[valid_indices],
        np.searchsorted(valid_indices, words.offsets),
        words.starts[valid_indices],
    )


def byte_mask(raw: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``raw`` that appear in ``byte_set``."""
    lookup_table = np.zeros(256, np.uint8)
    lookup_table[list(byte_set)] = 1
    return np.frombuffer(raw.translate(lookup_table.tobytes()), bool)


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return case-insensitive 64-bit hashes of all ``width``-word shingles, and each text's offset into them.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    lowercase_vocab = (
        pc.utf8_lower(words.spellings).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lowercase_vocab), np.uint64, len(lowercase_vocab)
    )
    counts = words.counts
    # Zero-pad each text so that shingles don't cross text boundaries.
    padded_offsets = lengths_to_offsets(counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = word_hashes[words.codes]
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    n_shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
    return mix64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], n_shingles)]
    ), lengths_to_offsets(n_shingles)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def permutation_multipliers(n_permutations: int) -> np.ndarray:
    """Generate odd multipliers that each define a different pseudorandom permutation of the shingle hashes."""
    return mix64(np.arange(1, n_permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1
