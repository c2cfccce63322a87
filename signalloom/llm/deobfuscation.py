"""Normalize leetspeak, spaced-out letters and repeated letters with a noisy-channel model.

Each suspicious span of text is expanded into a lattice in which a character can be kept, replaced by a letter
it resembles, or deleted, each at a cost. Viterbi decoding finds the path that minimizes these channel costs plus
the cost under a character language model trained on the corpus. Costs are negative natural log probabilities.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalloom.llm.batches import CHUNK_BYTES, split_batches, sanitize_text

# The model's alphabet: 0 for any word separator, a to z, and five buckets for all other letters.
SYMBOL_BITS = 5
SYMBOLS = 1 << SYMBOL_BITS
NGRAM_ORDER = 4
N_HISTORIES = SYMBOLS ** (NGRAM_ORDER - 1)
# The pseudo-count given to the next lower-order model when smoothing.
PRIOR_WEIGHT = 20

# Maps digits and punctuation to the letters they commonly replace.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
SPACERS = " .-_*"

LOOKALIKE_COST = 1.0
# A look-alike inside a word is rarely meant literally.
LITERAL_COST = 9.0
DROPPED_SPACER_COST = 0.0
KEPT_SPACER_COST = 4.0
DOUBLING_COST = 2.0
STRETCHING_COST = 0.5
# Ordinary words have double letters too, so only flag a pair that leads to a symbol above this cost (p ~ 1/150).
UNLIKELY_COST = 5.0

_LETTER = rf"(?:[^\W_]|[{re.escape(''.join(LOOKALIKES))}])"
_SPACER = f"[{re.escape(SPACERS)}]"
_WORD_END = r"(?![^\W_]|[@$'])"
# Prefer gaps that start with the same spacer over mixed ones, so an adjacent one-letter word is not merged in.
_SPACED_OUT = re.compile(
    rf"{_LETTER}(?=({_SPACER}))(?:\1{_SPACER}*+{_LETTER}){{2,}}{_WORD_END}"
    rf"|{_LETTER}(?! +{_LETTER}(?! )(?=({_SPACER}))(?:\2{_SPACER}*+{_LETTER}){{2}})"
    rf"(?:{_SPACER}++{_LETTER}){{2,}}{_WORD_END}"
)
_WORD = re.compile(rf"{_LETTER}+")


def build_symbol_table() -> np.ndarray:
    """Build a lookup table from lowercase code points below U+10000 to model symbols."""
    code_points = np.arange(1 << 16, dtype=np.uint32)
    table = np.where(
        np.char.isalpha(code_points.view("U1")), 27 + code_points % (SYMBOLS - 27), 0
    ).astype(np.uint8)
    table[[ord(letter) for letter in string.ascii_lowercase]] = np.arange(1, 27)
    return table


def train_character_model(docs: DataFrame) -> np.ndarray:
    """Train a character n-gram model on all texts and return each symbol's cost given each within-word history."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol_table = build_symbol_table()
        counts = np.zeros(SYMBOLS**NGRAM_ORDER, np.int64)
        for chunk in split_batches(batches, size=2 * CHUNK_BYTES):
            padding = " " * NGRAM_ORDER
            text = padding.join(["", *chunk["text"].to_pylist(), ""]).lower()
            symbols = symbol_table.take(_code_points(text), mode="clip").astype(
                np.int32
            )
            ngrams = symbols[: 1 - NGRAM_ORDER]
            for shift in range(1, NGRAM_ORDER):
                ngrams = ngrams << SYMBOL_BITS | symbols[shift : shift + len(ngrams)]
            counts += np.bincount(ngrams, minlength=len(counts))
        yield pa.record_batch({"gram": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_ngrams, "gram long, n long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    return _smoothed_costs(totals["gram"].to_numpy().copy(), totals["n"].to_numpy())


def _smoothed_costs(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    # Reset the history at word boundaries, and count consecutive separators once.
    for lag in range(1, NGRAM_ORDER):
        ngrams[ngrams >> lag * SYMBOL_BITS & (SYMBOLS - 1) == 0] %= SYMBOLS**lag
    count_table = np.bincount(
        ngrams, counts * (ngrams > 0), SYMBOLS**NGRAM_ORDER
    ).reshape([SYMBOLS] * NGRAM_ORDER)
    probabilities = np.full(SYMBOLS, 1 / SYMBOLS)
    for n_summed_axes in reversed(range(NGRAM_ORDER)):
        marginals = count_table.sum(axis=tuple(range(n_summed_axes)))
        probabilities = (marginals + PRIOR_WEIGHT * probabilities) / (
            marginals.sum(axis=-1, keepdims=True) + PRIOR_WEIGHT
        )
    return -np.log(probabilities).astype(np.float32).ravel()


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Deobfuscator:
    """Restores obfuscated text using a model from :func:`train_character_model`."""

    def __init__(self, costs: np.ndarray):
        self._costs = memoryview(costs)
        self._symbols = build_symbol_table()
        self._is_lookalike, self._is_spacer = np.zeros((2, 129), bool)
        self._is_lookalike[_code_points("".join(LOOKALIKES))] = True
        self._is_spacer[_code_points(SPACERS)] = True
        self._remembered = lru_cache(maxsize=1 << 16)(self.decode)

    def restore(self, text: str) -> str:
        """Lowercase the text and decode its suspicious spans. The rest is treated as unambiguous."""
        text, parts, cursor = text.lower(), [], 0
        for start in self._suspicious_words(text).tolist():
            if start >= cursor:
                span = _strip_trailing_punctuation(
                    (_SPACED_OUT.match(text, start) or _WORD.match(text, start))[0]
                )
                parts += [text[cursor:start], self._remembered(span)]
                cursor = start + len(span)
        return "".join([*parts, text[cursor:]])

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a span, using the Viterbi algorithm."""
        # Maps each history to the best path ending in it: its cost, and its characters as a linked list.
        states: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for arcs in [*build_lattice(span), [(" ", 0.0)]]:
            next_states = {}
            for history, (path_cost, path) in states.items():
                for char, channel_cost in arcs:
                    model_cost, next_history = self.step(history, char)
                    cost = path_cost + channel_cost + model_cost
                    if (
                        next_history not in next_states
                        or cost < next_states[next_history][0]
                    ):
                        next_states[next_history] = cost, (char, path)
            states = next_states
        chars, (_, path) = [], states[0][1]
        while path:
            char, path = path
            chars.append(char)
        return "".join(reversed(chars))

    def step(self, history: int, char: str) -> tuple[float, int]:
        """Return the language model cost of ``char`` (empty for a deletion) and the updated history."""
        if not char:
            return 0.0, history
        symbol = self._symbols.item(min(ord(char), len(self._symbols) - 1))
        ngram = history << SYMBOL_BITS | symbol
        return self._costs[ngram] if ngram else 0.0, (
            ngram % N_HISTORIES if symbol else 0
        )

    def _suspicious_words(self, text: str) -> np.ndarray:
        """Return the start offsets of words that may be obfuscated.

        Flags look-alikes next to letters, triple letters, unlikely double letters and spaced-out letters.
        """
        code_points = _code_points(f"\n{text}\n\n\n\n\n")
        symbols = self._symbols.take(code_points, mode="clip")
        is_letter = symbols > 0
        is_lookalike = self._is_lookalike.take(code_points, mode="clip")
        is_spacer = self._is_spacer.take(code_points, mode="clip")
        in_word = is_letter | is_lookalike
        is_isolated = in_word[1:-1] & ~in_word[:-2] & ~in_word[2:]
        is_suspicious = is_letter[1:-1] & (is_lookalike[:-2] | is_lookalike[2:])
        repeats = (
            np.flatnonzero(is_letter[1:] & (code_points[1:] == code_points[:-1])) + 1
        )
        is_suspicious[
            repeats[
                (code_points[repeats] == code_points[repeats + 1])
                | self._is_unlikely(symbols, repeats)
            ]
            - 1
        ] = True
        singletons = np.flatnonzero(is_isolated & is_spacer[2:])
        gap_ends = np.flatnonzero(is_spacer[:-1] & ~is_spacer[1:])
        next_starts = gap_ends[gap_ends.searchsorted(singletons, side="right")]
        is_suspicious[
            singletons[:-1][
                (next_starts[:-1] == singletons[1:]) & in_word[next_starts[1:] + 1]
            ]
        ] = True
        word_starts = np.flatnonzero(in_word[1:] & ~in_word[:-1])
        return word_starts[
            np.searchsorted(word_starts, np.flatnonzero(is_suspicious), side="right")
            - 1
        ]

    def _is_unlikely(self, symbols: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Flag double letters that are part of any unlikely n-gram. ``repeats`` indexes each pair's second letter."""
        ngrams = np.zeros(len(repeats), np.int64)
        is_unlikely = np.zeros(len(repeats), bool)
        in_word = True
        for shift in range(1 - NGRAM_ORDER, NGRAM_ORDER - 1):
            symbol = symbols.take(repeats + shift, mode="clip")
            ngrams = ngrams % N_HISTORIES << SYMBOL_BITS | symbol
            if shift >= 0:
                is_unlikely |= in_word & (self._costs.obj[ngrams] > UNLIKELY_COST)
                in_word &= symbol > 0
            ngrams *= symbol > 0
        return is_unlikely


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate decodings of each character with their channel costs."""
    for index, char in enumerate(span):
        if char in SPACERS:
            arcs = [(char, KEPT_SPACER_COST), ("", DROPPED_SPACER_COST)]
        elif char in LOOKALIKES:
            arcs = [
                (char, LITERAL_COST),
                *((letter, LOOKALIKE_COST) for letter in LOOKALIKES[char]),
            ]
        else:
            arcs = [(char, 0.0)]
        if span.endswith(char, 0, index):
            arcs.append(
                (
                    "",
                    (
                        STRETCHING_COST
                        if span.endswith(2 * char, 0, index)
                        else DOUBLING_COST
                    ),
                )
            )
        yield arcs


def _strip_trailing_punctuation(span: str) -> str:
    """Strip trailing exclamation marks and runs of three or more punctuation marks, which do not encode letters."""
    span = span.rstrip("!")
    stripped = span.rstrip(string.punctuation)
    return stripped if len(span) - len(stripped) >= 3 else span
