"""Quality filtering by weak supervision, in SQL expressions only.

Each rule accepts a text, rejects it or abstains. No rule has a veto: expectation-maximisation
(Dawid and Skene, 1979) learns from their agreement, without labels, how often each is right on good
and on bad texts, and a text is kept if its posterior probability of being good is high enough.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    tanh,
    transform,
    when,
    xxhash64,
)

from signalloom.llm.batches import row_as_struct
from signalloom.session import written

ACCEPT, ABSTAIN, REJECT = 1, 0, -1

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Shares of fewer words than this say little, so that all rules abstain.
MIN_VOTING_WORDS = 20

# The measures that count the matches of a pattern.
COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[\p{Punct}\d]",
    "n_mark_runs": r"[!?#*$%&]{2,}+",
    "n_sentence_ends": r"[.!?。](?!\S)",
}
BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

Votes = tuple[int, ...]


@dataclass(frozen=True)
class QualityRule:
    """A measure in SQL, the range in which it accepts a text, and the wider one outside of which it rejects it."""

    name: str
    measure: str
    usual: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self) -> Column:
        """The rule's vote on a row of measures."""
        value = expr(self.measure)
        return (
            when(col("n_words") < MIN_VOTING_WORDS, ABSTAIN)
            .when(value.between(*self.usual), ACCEPT)
            .when(~value.between(*self.tolerated), REJECT)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("word_length", "word_chars / n_words", (3, 10), (2, 14)),
    QualityRule("symbols", "n_symbols / n_words", (0, 0.02), (0, 0.15)),
    QualityRule("non_letters", "n_non_letters / word_chars", (0, 0.08), (0, 0.25)),
    QualityRule(
        "letterless_words", "n_letterless_words / n_words", (0, 0.05), (0, 0.2)
    ),
    QualityRule("capitals", "n_capitals / word_chars", (0, 0.1), (0, 0.4)),
    QualityRule("mark_runs", "n_mark_runs / n_words", (0, 0.01), (0, 0.1)),
    QualityRule("sentences", "n_sentence_ends / n_words", (0.03, 0.25), (0.005, 0.5)),
    QualityRule("repeated_phrases", "n_repeat_words / n_words", (0, 0.1), (0, 0.5)),
    QualityRule("repeated_lines", "n_dup_lines / n_lines", (0, 0.1), (0, 0.5)),
    QualityRule(
        "vocabulary", "ln(n_distinct_words) / ln(n_words)", (0.88, 1), (0.7, 1)
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good texts, and for each rule how many of its votes are right on good and on bad texts."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls, tally: Mapping[Votes, int], n_rules: int, tolerance: float = 1e-9
    ) -> LabelModel:
        """Fit by expectation-maximisation, given how many texts got each combination of votes.

        It starts from the belief that one rejection makes a text doubtful and two make it bad.
        """
        beliefs = {
            votes: max(0.0, 1 - votes.count(REJECT) / 2) for votes in sorted(tally)
        }
        while True:
            model = cls._most_likely(tally, beliefs, n_rules)
            updated = {votes: model.probability(votes) for votes in beliefs}
            moved = sum(
                tally[votes] * (updated[votes] - beliefs[votes]) ** 2
                for votes in beliefs
            )
            if moved <= tolerance * sum(tally.values()):
                return model
            beliefs = updated

    @classmethod
    def _most_likely(
        cls, tally: Mapping[Votes, int], beliefs: Mapping[Votes, float], n_rules: int
    ) -> LabelModel:
        good = {votes: tally[votes] * belief for votes, belief in beliefs.items()}
        bad = {votes: tally[votes] - texts for votes, texts in good.items()}

        def accuracy(texts: Mapping[Votes, float], rule: int, right: int) -> float:
            cast = sum(n for votes, n in texts.items() if votes[rule] != ABSTAIN)
            # One imagined vote, mostly right, decides where the corpus has none.
            return (
                sum(n for votes, n in texts.items() if votes[rule] == right) + 0.7
            ) / (cast + 1)

        return cls(
            (sum(good.values()) + 1) / (sum(tally.values()) + 2),
            tuple(accuracy(good, rule, ACCEPT) for rule in range(n_rules)),
            tuple(accuracy(bad, rule, REJECT) for rule in range(n_rules)),
        )

    def evidence(self, rule: int, vote: int) -> float:
        """The log-odds that a vote adds. A rule that is worse than chance is ignored, not inverted."""
        on_good = self.right_on_good[rule]
        on_bad = self.right_on_bad[rule]
        if vote == ABSTAIN or on_good + on_bad <= 1:
            return 0.0
        return math.log(
            on_good / (1 - on_bad) if vote == ACCEPT else (1 - on_good) / on_bad
        )

    def probability(self, votes: Votes) -> float:
        """The posterior probability that a text with these votes is good."""
        log_odds = self._prior() + sum(
            self.evidence(rule, vote) for rule, vote in enumerate(votes)
        )
        return (1 + math.tanh(log_odds / 2)) / 2

    def posterior(self, votes: Sequence[Column]) -> Column:
        """:meth:`probability` as an expression."""
        log_odds = lit(self._prior())
        for rule, vote in enumerate(votes):
            accepted = when(vote == ACCEPT, self.evidence(rule, ACCEPT))
            log_odds += accepted.when(
                vote == REJECT, self.evidence(rule, REJECT)
            ).otherwise(0.0)
        return (1 + tanh(log_odds / 2)) / 2

    def _prior(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))


def rate_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Measure every text, let the rules vote, and weigh the votes by what the whole corpus says of the rules.

    Every input row gives one output row, also if its id is null or repeated; an empty table gives none.
    A null or empty text has no words and so fails the base test.

    Returns:
        ``doc_id``; ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``, the
        lines with a word that equal an earlier line; ``n_repeat_words``, the words in three-word windows that
        occur more than once; ``base_failed``, for under 50 words or over half of them repeated; ``kept``, false
        if the base test failed and otherwise the model's verdict; ``probability``; and ``votes`` by rule.
    """
    rated = _with_quality_ratings(docs, col("doc_id"), rules, min_probability)
    return rated.select(
        col("row").alias("doc_id"),
        *BASE_MEASURES,
        "base_failed",
        "kept",
        "probability",
        "votes",
    )


def keep_good_documents(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """The rows that :func:`rate_quality` keeps, with all their columns. No text is shuffled."""
    return (
        _with_quality_ratings(docs, row_as_struct(docs), rules, min_probability)
        .where("kept")
        .select("row.*")
    )


def _with_quality_ratings(
    docs: DataFrame,
    carried: Column,
    rules: Sequence[QualityRule],
    min_probability: float,
) -> DataFrame:
    ballot = struct(*(rule.vote().alias(rule.name) for rule in rules))
    voted = written(
        _compute_measures(docs, carried).select(
            "row", *BASE_MEASURES, ballot.alias("votes")
        )
    )
    # However large the corpus, there are at most 3 ** len(rules) combinations.
    tally = {tuple(votes): n for votes, n in voted.groupBy("votes").count().collect()}
    model = LabelModel.fit(tally, len(rules))
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        voted.withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn(
            "probability", model.posterior([col("votes")[rule.name] for rule in rules])
        )
        .withColumn(
            "kept", ~col("base_failed") & (col("probability") >= min_probability)
        )
    )


def _compute_measures(docs: DataFrame, carried: Column) -> DataFrame:
    """The measures of each text. Arrays that lambdas index get a projection of their own, to be built just once."""
    text, words, lines, windows, repeats = map(
        col, ("text", "words", "lines", "windows", "repeats")
    )

    def window_at(word: Column, start: Column) -> Column:
        following = (words[start + shift] for shift in range(1, REPEAT_WINDOW))
        return struct(xxhash64(word, *following).alias("hash"), start.alias("start"))

    def has_twin(window: Column, rank: Column) -> Column:
        return (window.hash == get(windows, rank - 1).hash) | (
            window.hash == get(windows, rank + 1).hash
        )

    def total(values: Column) -> Column:
        return aggregate(values, lit(0), lambda so_far, value: so_far + value)

    first_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    newly_covered = transform(
        repeats, lambda start, i: least(get(repeats, i + 1) - start, lit(REPEAT_WINDOW))
    )
    measures = {
        "n_words": size(words),
        "word_chars": total(transform(words, lambda word: length(word))),
        "n_distinct_words": size(array_distinct(words)),
        "n_letterless_words": size(F.filter(words, lambda word: ~word.rlike(r"\p{L}"))),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": total(newly_covered),
        **{
            name: regexp_count(text, lit(pattern))
            for name, pattern in COUNT_PATTERNS.items()
        },
    }
    return (
        docs.select(carried.alias("row"), coalesce(text, lit("")).alias("text"))
        .withColumn("words", regexp_extract_all(text, lit(WORD_PATTERN), 0))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
        .withColumn("windows", sort_array(transform(first_words, window_at)))
        .withColumn("repeats", sort_array(F.filter(windows, has_twin).start))
        .select(
            "row", *(value.cast("long").alias(name) for name, value in measures.items())
        )
    )
