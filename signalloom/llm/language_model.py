"""Score documents with a neural language model trained on the corpus itself.

The most frequent words each get their own model symbol. Every other word maps to a suffix class and receives
a share of that class's probability proportional to its smoothed corpus count. This gives every word a
probability while keeping the model size fixed. Word counts stay in a DataFrame: only the most frequent are
broadcast, and rare words are looked up with a join.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from signalloom.llm.batches import (
    CHUNK_BYTES,
    split_batches,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
    rebatch_by_group,
    sanitize_text,
)
from signalloom.llm.log_bilinear import LogBilinear
from signalloom.llm.words import split_words
from signalloom.operators.skew import join_lookup
from signalloom.session import written

SMOOTHING = 0.1
# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""
SUFFIX_CHARS = 3
N_SUFFIX_CLASSES = 512
# One learning rate per phase. Each phase trains on its share of the texts, then averages the tasks' models.
LEARNING_RATES = (0.3, 0.25, 0.1, 0.03)
SHARD_TOKENS = 2_000_000
LOOKUP_CHUNK_BYTES = 4 * CHUNK_BYTES

ENCODED_SCHEMA = "doc_id long, held_out boolean, n_tokens long, log_counts double, symbols binary, rare_words array<string>"


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent ``words`` and their ``counts``, end token first. The first ``n_own`` are model symbols."""

    words: pa.Array
    counts: np.ndarray
    n_own: int


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    *,
    model_words: int = 1536,
    dimensions: int = 16,
    broadcast_words: int = 250_000,
) -> DataFrame:
    """Train on the documents that are not held out, and compute the log probability of every document.

    Text is tokenized by lowercasing A to Z, splitting on ASCII whitespace and appending an end token. A null or
    empty text has only the end token. Every input row is counted and produces one output row, even for null or
    duplicate ids. Without training rows, all symbols are equally likely. Empty input returns no rows.

    Args:
        docs: The documents to score.
        held_out: A predicate selecting the rows to exclude from training; null is treated as false.
        model_words: The number of most frequent words that get their own embeddings.
        dimensions: The embedding size.
        broadcast_words: The maximum number of word counts to broadcast. Must be at least ``model_words``.

    Returns:
        ``doc_id``; ``held_out``; ``n_tokens``; ``n_known``, how many of those were seen in training;
        ``train_tokens``; ``base_score``, the log10 probability under a unigram model with add-0.1 smoothing;
        ``score``, the log10 probability under the trained model; and that model's per-token ``perplexity``.
    """
    if not 1 <= model_words <= min(broadcast_words, 2**16 - N_SUFFIX_CLASSES):
        raise ValueError(
            f"model_words must be from 1 to {2**16 - N_SUFFIX_CLASSES}, and at most broadcast_words"
        )
    sc = docs.sparkSession.sparkContext
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = docs.select(
        col("doc_id").cast("long"),
        is_held_out.alias("held_out"),
        sanitize_text().alias("text"),
    )

    partial_counts = texts.where("NOT held_out").mapInArrow(
        _count_words, "word string, ending long, n long"
    )
    word_counts = written(
        partial_counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))
    )
    tokens_by_suffix, words_by_suffix = np.zeros((2, N_SUFFIX_CLASSES), np.int64)
    for suffix_class, n_tokens, n_words in (
        word_counts.groupBy("ending").agg(F.sum("n"), count("*")).collect()
    ):
        tokens_by_suffix[suffix_class], words_by_suffix[suffix_class] = (
            n_tokens,
            n_words,
        )
    train_tokens = int(tokens_by_suffix.sum())
    train_words = int(words_by_suffix.sum())
    vocabulary = _build_vocabulary(word_counts, model_words, broadcast_words)
    symbol_counts = _smoothed_symbol_counts(
        vocabulary, tokens_by_suffix, words_by_suffix
    )

    encoded = texts.mapInArrow(
        partial(_encode_batches, sc.broadcast(vocabulary)), ENCODED_SCHEMA
    )
    encoded = written(encoded.withColumn("row_id", monotonically_increasing_id()))
    initial_model = LogBilinear.untrained(
        symbol_counts / symbol_counts.sum(), dimensions
    )
    model = _train_model(initial_model, encoded.where("NOT held_out"), train_tokens)
    scorer = partial(
        _score_batches,
        sc.broadcast((model, model.log_normalisers(), np.log10(symbol_counts))),
    )
    to_score = encoded.drop("rare_words")
    scored = to_score.mapInArrow(
        scorer, to_score.drop("symbols").withColumn("log_symbols", lit(0.0)).schema
    )

    rare_word_counts = join_lookup(
        encoded.select("row_id", explode("rare_words").alias("word")),
        word_counts,
        ["word"],
        "left",
    )
    rare_word_stats = rare_word_counts.groupBy("row_id").agg(
        F.sum(log10(coalesce("n", lit(0)) + SMOOTHING)).alias("rare_log_counts"),
        count_if(col("n").isNull()).alias("n_unknown"),
    )
    log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
    score = log_counts + col("log_symbols")
    return scored.join(rare_word_stats, "row_id", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_tokens") - coalesce("n_unknown", lit(0))).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            log_counts
            - col("n_tokens") * math.log10(train_tokens + SMOOTHING * (train_words + 1))
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts and return the distinct tokens, each token's index into them, and the per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    dictionary = pa.concat_arrays([words.spellings, pa.array([END_TOKEN])])
    return (
        dictionary,
        np.insert(words.codes, words.offsets[1:], len(words.spellings)),
        lengths_to_offsets(words.counts + 1),
    )


def _suffix_classes(words: pa.Array) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -SUFFIX_CHARS).dictionary_encode()
    classes = [
        zlib.crc32(suffix.encode()) % N_SUFFIX_CLASSES
        for suffix in suffixes.dictionary.to_numpy(zero_copy_only=False)
    ]
    return np.array(classes, np.int64)[suffixes.indices.to_numpy()]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, size=LOOKUP_CHUNK_BYTES):
        words, codes, _ = _tokens(chunk["text"])
        yield pa.record_batch(
            {"word": words, "ending": _suffix_classes(words), "n": np.bincount(codes)}
        )


def _build_vocabulary(
    word_counts: DataFrame, model_words: int, max_words: int
) -> Vocabulary:
    """Collect up to ``max_words`` of the most frequent words, using a histogram cutoff to avoid a global sort."""
    count_bin = floor(log2("n") * 16)
    min_bin, n_words = math.inf, 1
    for bin_id, bin_size in sorted(
        word_counts.where(col("word") != END_TOKEN)
        .groupBy(count_bin)
        .count()
        .collect(),
        reverse=True,
    ):
        if (n_words := n_words + bin_size) > max_words:
            break
        min_bin = bin_id
    is_end = col("word") == END_TOKEN
    top_words = (
        word_counts.where((count_bin >= min_bin) | is_end)
        .select("word", "n", is_end.alias("is_end"))
        .toArrow()
    )
    top_words = top_words.sort_by(
        [("is_end", "descending"), ("n", "descending"), ("word", "ascending")]
    )
    return Vocabulary(
        top_words["word"].combine_chunks(),
        top_words["n"].to_numpy(),
        max(1, min(model_words, len(top_words))),
    )


def _smoothed_symbol_counts(
    vocabulary: Vocabulary, tokens_by_suffix: np.ndarray, words_by_suffix: np.ndarray
) -> np.ndarray:
    """Return the smoothed count of each symbol. Each suffix class reserves mass for one unseen word."""
    top_counts = vocabulary.counts[: vocabulary.n_own]
    suffix_classes = _suffix_classes(vocabulary.words[: vocabulary.n_own])
    n_tokens = tokens_by_suffix - np.bincount(
        suffix_classes, top_counts, N_SUFFIX_CLASSES
    )
    n_words = (
        words_by_suffix - np.bincount(suffix_classes, minlength=N_SUFFIX_CLASSES) + 1
    )
    return np.concatenate(
        [
            np.resize(top_counts, vocabulary.n_own) + SMOOTHING,
            n_tokens + SMOOTHING * n_words,
        ]
    )


def _encode_batches(
    shared: Broadcast[Vocabulary], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as symbols, with the summed log counts of its frequent words and a list of its rare words."""
    for chunk in split_batches(batches, size=LOOKUP_CHUNK_BYTES):
        vocabulary = shared.value
        words, codes, offsets = _tokens(chunk["text"])
        ranks = pc.index_in(words, value_set=vocabulary.words).fill_null(-1).to_numpy()
        symbols = np.where(
            (ranks >= 0) & (ranks < vocabulary.n_own),
            ranks,
            vocabulary.n_own + _suffix_classes(words),
        )
        log_counts = np.append(np.log10(vocabulary.counts + SMOOTHING), 0)[ranks]
        rare_positions = np.flatnonzero((ranks < 0)[codes])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "n_tokens": np.diff(offsets),
                "log_counts": np.add.reduceat(log_counts[codes], offsets[:-1]),
                "symbols": pack_binary(symbols.astype(np.uint16)[codes], offsets),
                "rare_words": pa.ListArray.from_arrays(
                    np.searchsorted(rare_positions, offsets),
                    words.take(codes[rare_positions]),
                ),
            }
        )


def _train_model(model: LogBilinear, encoded: DataFrame, n_tokens: int) -> LogBilinear:
    """Train for one epoch. Shards are assigned by hash, so the model does not depend on the input partitioning."""
    n_shards = max(1, math.ceil(n_tokens / len(LEARNING_RATES) / SHARD_TOKENS))
    shard_id = pmod(xxhash64("doc_id", "symbols"), lit(len(LEARNING_RATES) * n_shards))
    for phase, rate in enumerate(LEARNING_RATES):
        shards = encoded.where(floor(shard_id / n_shards) == phase).select(
            shard_id.cast("int").alias("shard"), "symbols"
        )
        partitioned = shards.repartitionById(n_shards, "shard").sortWithinPartitions(
            "shard", "symbols"
        )
        shard_weights = partitioned.mapInArrow(
            partial(_train_on_shards, model, rate),
            "slot long, weight float, n_tokens long",
        )
        weighted_mean = (
            F.sum(col("weight").cast("double") * col("n_tokens")) / F.sum("n_tokens")
        ).alias("weight")
        averaged = (
            shard_weights.groupBy("slot").agg(weighted_mean).toArrow().sort_by("slot")
        )
        if len(averaged):
            model = replace(
                model, weights=averaged["weight"].to_numpy().astype(np.float32)
            )
    return model


def _train_on_shards(
    model: LogBilinear, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shards, offsets in rebatch_by_group(batches, "shard"):
        for start, end in pairwise(offsets):
            symbols, _ = unpack_binary(shards["symbols"][start:end], np.uint16)
            weights = model.trained(
                symbols, rate, seed=shards["shard"][start].as_py()
            ).weights
            weight_indices = np.arange(len(weights))
            yield pa.record_batch(
                {
                    "slot": weight_indices,
                    "weight": weights,
                    "n_tokens": np.full(len(weight_indices), len(symbols)),
                }
            )


def _score_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add ``log_symbols``: each text's log10 probability, excluding the log counts of its words."""
    for chunk in split_batches(batches, "symbols"):
        model, log_normalisers, log_symbol_counts = shared.value
        symbols, offsets = unpack_binary(chunk["symbols"], np.uint16)
        token_scores = (
            model.log_probabilities(symbols, log_normalisers) / math.log(10)
            - log_symbol_counts[symbols]
        )
        yield chunk.drop_columns("symbols").append_column(
            "log_symbols", np.add.reduceat(token_scores, offsets[:-1])
        )
