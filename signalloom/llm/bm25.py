"""A BM25 inverted index with block-max WAND search (Ding and Suel, 2011).

Blocks are ranges of entry ids shared by all terms. This allows block maxima to be summed for a whole batch
of queries at once, so cursors only scan blocks whose upper bound reaches the threshold.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from signalloom.llm.batches import (
    chunk_offsets_by_size,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)

# BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75
BLOCK_ENTRIES = 8
CELLS_PER_STEP = 1 << 20

# (current entry id, position in the postings, block end offset, block max score)
Cursor = tuple[int, int, int, float]


class CollectionStats(NamedTuple):
    """A collection's entry count, mean entry length, and document frequencies (``holders``) for ``terms``."""

    n_entries: int
    mean_length: float
    terms: np.ndarray
    holders: np.ndarray

    def rarity(self, terms: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency (IDF) of each term. All must be present in ``self.terms``."""
        order = np.argsort(self.terms)
        doc_freqs = self.holders[order[self.terms.searchsorted(terms, sorter=order)]]
        return np.log1p((self.n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))


class Bm25Index:
    """An inverted index over entries, given as non-empty lists of 64-bit terms flattened into one array.

    Scores are normalised per entry so that one threshold works for any length. A score of 1 corresponds to matching
    all of the entry's terms, or ``full_terms`` terms of average weight if it has more.

    If the entries belong to a larger ``collection``, scores match those from an index of the full collection.
    """

    def __init__(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        full_terms: int,
        collection: CollectionStats | None = None,
    ):
        lengths = np.diff(offsets)
        n_entries = len(offsets) - 1
        self.vocabulary, term_ids = np.unique(terms, return_inverse=True)
        pairs, term_freqs = np.unique(
            term_ids * n_entries + offsets_to_parent_indices(offsets),
            return_counts=True,
        )
        posting_terms, self.entries = np.divmod(pairs, n_entries)
        stats = collection or CollectionStats(
            n_entries, lengths.mean(), self.vocabulary, np.bincount(posting_terms)
        )
        length_norm = K1 * (1 - B + B * lengths[self.entries] / stats.mean_length)
        raw_scores = (
            stats.rarity(self.vocabulary)[posting_terms]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm)
        )
        self.weights = (
            raw_scores
            * (
                np.maximum(1, lengths / full_terms)
                / np.bincount(self.entries, raw_scores)
            )[self.entries]
        )

        # A slice is the part of one term's postings that lies in one block.
        self._n_blocks = n_entries // BLOCK_ENTRIES + 1
        self._slices = run_offsets(
            posting_terms * self._n_blocks + self.entries // BLOCK_ENTRIES
        )
        self._slice_blocks = self.entries[self._slices[:-1]] // BLOCK_ENTRIES
        self._slice_maxima = np.maximum.reduceat(self.weights, self._slices[:-1])
        self._term_slices = run_offsets(posting_terms[self._slices[:-1]])

        # Prefilter on a term's leading bits to reject most out-of-vocabulary terms without a binary search.
        self._shift = 64 - (len(self.vocabulary).bit_length() + 5)
        self._maybe_known = np.zeros(1 << (64 - self._shift), bool)
        self._maybe_known[self.vocabulary >> self._shift] = True

    def known(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term ids of the terms found in the vocabulary."""
        positions = np.flatnonzero(
            self._maybe_known[(terms >> self._shift).view(np.int64)]
        )
        term_ids = self.vocabulary.searchsorted(terms[positions])
        is_known = self.vocabulary.take(term_ids, mode="clip") == terms[positions]
        return positions[is_known], term_ids[is_known]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query_id, entry_id, score)`` for every score at or above a positive threshold.

        The inputs are parallel arrays: query ``query_ids[i]`` contains term ``term_ids[i]``.
        """
        pairs = np.sort(query_ids * len(self.vocabulary) + term_ids)
        query_ids, term_ids = np.divmod(
            pairs[run_offsets(pairs)[:-1]], len(self.vocabulary)
        )
        query_offsets = run_offsets(query_ids)
        n_slices = self._term_slices[term_ids + 1] - self._term_slices[term_ids]
        query_costs = np.add.reduceat(n_slices, query_offsets[:-1]) + self._n_blocks
        for start, end in pairwise(chunk_offsets_by_size(query_costs, CELLS_PER_STEP)):
            chunk = slice(query_offsets[start], query_offsets[end])
            slices = concat_ranges(self._term_slices[term_ids[chunk]], n_slices[chunk])
            rows = offsets_to_parent_indices(query_offsets[start : end + 1]).repeat(
                n_slices[chunk]
            )
            cells = rows * self._n_blocks + self._slice_blocks[slices]
            candidates = np.flatnonzero(
                (np.bincount(cells, self._slice_maxima[slices]) >= threshold)[cells]
            )
            candidates = candidates[np.argsort(cells[candidates])]
            for low, high in pairwise(run_offsets(cells[candidates])):
                query_id = int(query_ids[query_offsets[start + rows[candidates[low]]]])
                for entry_id, score in self._walk(
                    slices[candidates[low:high]], threshold
                ):
                    yield query_id, entry_id, score

    def _walk(
        self, slices: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Run WAND within a block, skipping to the pivot: the first entry whose upper bound reaches the threshold."""
        entries = memoryview(self.entries)
        starts = self._slices[slices]
        columns = (
            self.entries[starts],
            starts,
            self._slices[slices + 1],
            self._slice_maxima[slices],
        )
        cursors: list[Cursor] = sorted(
            zip(*(column.tolist() for column in columns), strict=True)
        )
        while (
            pivot_idx := bisect_left(
                list(accumulate(cursor[3] for cursor in cursors)), threshold
            )
        ) < len(cursors):
            target = pivot = cursors[pivot_idx][0]
            if cursors[0][0] == pivot:
                score = self.weights[
                    [pos for entry_id, pos, _, _ in cursors if entry_id == pivot]
                ].sum()
                if score >= threshold:
                    yield pivot, float(score)
                target += 1
            advanced = (
                (bisect_left(entries, target, pos, end), end, max_score)
                for _, pos, end, max_score in cursors
            )
            cursors = sorted(
                (entries[pos], pos, end, max_score)
                for pos, end, max_score in advanced
                if pos < end
            )
