"""Toxicity scoring of deobfuscated documents.

Scores come from a logistic regression on the words and word stems of the deobfuscated text. Its weights are sparse
and non-negative, so surrounding an insult with benign text doesn't lower the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    desc,
    log,
    when,
    xxhash64,
)

from signalloom.llm.batches import (
    split_batches,
    offsets_to_parent_indices,
    run_offsets,
    select_texts,
)
from signalloom.llm.deobfuscation import Deobfuscator, train_character_model
from signalloom.llm.words import split_terms
from signalloom.session import written

# A stem is a prefix of a word padded with a trailing space, so the longest stems match whole words.
STEM_CHARS = (4, 5, 6, 7, 32)
MAX_STEMS = 2_000
# A candidate stem must be at least this many times as frequent in toxic texts as in non-toxic ones.
MIN_LIFT = 3
L1_PENALTY, L2_PENALTY = 0.1, 0.3
FIT_STEPS = 1_000


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    threshold: float = 0.7,
) -> DataFrame:
    """Deobfuscate texts with a character model of the corpus, then score them with a classifier trained on labels.

    A score depends only on the text. Each input row produces one output row, even if its id is null or
    duplicated; a null or empty text gets the lowest score. Null labels and labels of unknown documents are ignored,
    and a document is toxic if any of its labels is positive. Without labels, every score is 0.5.

    Args:
        docs: The documents to score.
        labels: Training labels with ``doc_id`` and ``toxic`` (0 or 1). Exclude any held-out rows.
        max_examples: The maximum number of labelled documents to train on; larger sets are sampled by hash.
        threshold: The minimum score at which a document is predicted to be toxic.

    Returns:
        ``doc_id``, ``score`` (0 to 1), and ``predicted`` (0 or 1).
    """
    costs = docs.sparkSession.sparkContext.broadcast(train_character_model(docs))
    train_df = _select_training_examples(docs, labels, max_examples)
    classifier = _fit_classifier(
        written(
            train_df.mapInArrow(partial(_deobfuscate_batches, costs), train_df.schema)
        )
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _deobfuscate_batches(costs, batches):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "score": classifier.scores(chunk["text"])}
            )

    scores_df = select_texts(docs).mapInArrow(
        score_batches, "doc_id long, score double"
    )
    return scores_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def deobfuscate_texts(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and its lowercased, deobfuscated ``text``, as passed to the classifier."""
    costs = docs.sparkSession.sparkContext.broadcast(train_character_model(docs))
    return select_texts(docs).mapInArrow(
        partial(_deobfuscate_batches, costs), "doc_id long, text string"
    )


@dataclass(frozen=True)
class StemClassifier:
    """A logistic regression on stem counts over a fixed vocabulary."""

    stems: pa.Array
    weights: np.ndarray
    bias: float = 0.0

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse text-by-stem feature matrix in COO format (rows, columns, values), sorted by row."""
        words, packed_indices = split_terms(texts), []
        for stems in _extract_stems(words.spellings):
            columns = pc.index_in(stems, value_set=self.stems).fill_null(-1).to_numpy()
            positions = np.flatnonzero((columns >= 0)[words.codes])
            packed_indices.append(
                offsets_to_parent_indices(positions.searchsorted(words.offsets)) << 32
                | columns[words.codes[positions]]
            )
        packed_indices, counts = np.unique(
            np.concatenate(packed_indices), return_counts=True
        )
        return packed_indices >> 32, packed_indices & 0xFFFFFFFF, np.sqrt(counts)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns, values = self.features(texts)
        return _sigmoid(
            self.bias + np.bincount(rows, values * self.weights[columns], len(texts))
        )


def _deobfuscate_batches(
    costs: Broadcast[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    deobfuscator = Deobfuscator(costs.value)
    for chunk in split_batches(batches):
        texts = pa.array(
            map(deobfuscator.restore, chunk["text"].to_pylist()), pa.string()
        )
        yield chunk.set_column(chunk.schema.get_field_index("text"), "text", texts)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return ``text`` and ``toxic`` for at most ``limit`` labelled documents."""
    valid_labels_df = labels.where(col("toxic").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        bool_or(col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_df = doc_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    labelled_df = select_texts(docs).join(broadcast(sampled_df), "doc_id")
    return (
        labelled_df.groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
    )


def _extract_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words' stems for each stem length, with null where a shorter stem already covers the padded word."""
    padded = pc.binary_join_element_wise(words, "", " ")
    lengths = pc.utf8_length(padded)
    for prev_length, length in zip((0, *STEM_CHARS), STEM_CHARS, strict=False):
        yield pc.if_else(
            pc.greater(lengths, prev_length),
            pc.utf8_slice_codeunits(padded, 0, length),
            None,
        )


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each stem's document frequency in toxic and non-toxic texts, per chunk."""
    for chunk in split_batches(batches):
        words = split_terms(chunk["text"])
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        for stems in _extract_stems(words.spellings):
            encoded = stems.dictionary_encode(null_encoding="encode")
            packed_indices = np.sort(
                offsets_to_parent_indices(words.offsets) << 32
                | encoded.indices.to_numpy()[words.codes]
            )
            packed_indices = packed_indices[run_offsets(packed_indices)[:-1]]
            counts = np.bincount(
                2 * (packed_indices & 0xFFFFFFFF) + is_toxic[packed_indices >> 32],
                minlength=2 * len(encoded.dictionary),
            )
            yield pa.record_batch(
                {
                    "stem": encoded.dictionary,
                    "toxic": counts[1::2],
                    "other": counts[::2],
                }
            ).drop_null()


def _select_predictive_stems(train_df: DataFrame) -> pa.Table:
    """Return the stems most significantly associated with toxic texts by the G-test, with their ``lift``."""
    n_toxic, n_other = train_df.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    counts_df = train_df.mapInArrow(_count_stems, "stem string, toxic long, other long")
    toxic_freq = F.sum("toxic")
    other_freq = F.sum("other")

    def log_likelihood(n_pos: Column, n_neg: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / (n_pos + n_neg))).otherwise(0)
            for n in (n_pos, n_neg)
        )

    lift = (toxic_freq / (n_toxic + 1)) / ((other_freq + 1) / (n_other + 1))
    association = log_likelihood(toxic_freq, other_freq) + log_likelihood(
        n_toxic - toxic_freq, n_other - other_freq
    )
    stems_df = (
        counts_df.groupBy("stem")
        .agg(lift.alias("lift"), association.alias("evidence"))
        .where(col("lift") >= MIN_LIFT)
    )
    return (
        stems_df.orderBy(desc("evidence"), "stem")
        .limit(MAX_STEMS)
        .select("stem", "lift")
        .toArrow()
    )


def _fit_classifier(train_df: DataFrame) -> StemClassifier:
    predictive_stems = _select_predictive_stems(train_df)
    untrained_model = StemClassifier(
        predictive_stems["stem"].combine_chunks(), np.zeros(len(predictive_stems))
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            rows, columns, values = untrained_model.features(chunk["text"])
            offsets = rows.searchsorted(np.arange(len(chunk) + 1))
            columns, values = (
                pa.ListArray.from_arrays(offsets, flat) for flat in (columns, values)
            )
            yield pa.record_batch(
                {"toxic": chunk["toxic"], "columns": columns, "values": values}
            )

    features = train_df.mapInArrow(
        extract_features, "toxic boolean, columns array<long>, values array<double>"
    ).toArrow()
    column_lists = features["columns"].combine_chunks()
    rows = pc.list_parent_indices(column_lists).to_numpy()
    columns = column_lists.flatten().to_numpy()
    # Scale the features so that stems with higher lift are regularised less.
    scales = np.log(predictive_stems["lift"].to_numpy()) ** 2
    values = features["values"].combine_chunks().flatten().to_numpy() * scales[columns]
    weights, bias = fit_sparse_logistic(
        rows, columns, values, features["toxic"].to_numpy(), len(scales)
    )
    return replace(untrained_model, weights=weights * scales, bias=bias)


def fit_sparse_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    n_columns: int,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights with an elastic-net penalty, and a bias, by accelerated projected gradient descent."""
    n_rows = len(labels)
    rows = np.append(rows, np.arange(n_rows))
    columns = np.append(columns, np.full(n_rows, n_columns))
    values = np.append(values, np.ones(n_rows))
    # The row sums of the Hessian's upper bound give a safe step size for each weight.
    curvature = (
        np.bincount(
            columns, values * np.bincount(rows, values, n_rows)[rows], n_columns + 1
        )
        / 4
        + L2_PENALTY
    )
    weights = lookahead = np.zeros(n_columns + 1)
    for step in range(FIT_STEPS):
        errors = (
            _sigmoid(np.bincount(rows, values * lookahead[columns], n_rows)) - labels
        )
        updated = (
            lookahead
            - np.bincount(columns, values * errors[rows], n_columns + 1) / curvature
        )
        updated[:-1] = np.maximum(
            updated[:-1] - (L1_PENALTY + L2_PENALTY * lookahead[:-1]) / curvature[:-1],
            0,
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights[:-1], float(weights[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
