"""Text quality filtering with weak supervision.

Each rule casts a positive vote, casts a negative vote, or abstains. Expectation-maximisation (EM)
estimates each rule's accuracy on good and bad texts without labels (Dawid and Skene, 1979).
Texts are classified by posterior probability, so a single unreliable rule cannot reject a text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, get, lit, when

# Each rule has three possible votes, so at most 3 ** 12 vote patterns are collected to the driver.
MAX_RULES = 12

# Each rule targets one defect, so it is expected to pass nearly all good texts and catch only
# some bad ones. These priors carry a pseudo-count of ten texts per class.
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.3
_PRIOR_TEXTS = 10
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class QualityRule:
    """A labelling function that thresholds the SQL expression ``measure``.

    Votes 1 at or below ``good``, -1 at or above ``bad``, and 0 (abstain) in between or on null.
    """

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        metric = expr(self.measure)
        return when(metric >= self.bad, -1).when(metric <= self.good, 1).otherwise(0)


DEFAULT_RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.02, 0.1),
    QualityRule(
        "punctuation", "1 - try_divide(n_letters + n_digits, word_chars)", 0.12, 0.25
    ),
    QualityRule("lone_marks", "try_divide(n_mark_words, n_words)", 0.05, 0.15),
    QualityRule("capitals", "try_divide(n_capitals, n_letters)", 0.1, 0.4),
    QualityRule("digits", "try_divide(n_digits, word_chars)", 0.05, 0.3),
    QualityRule("exclamations", "try_divide(n_exclamations, n_words)", 0.02, 0.2),
    QualityRule(
        "odd_word_length", "abs(ln(try_divide(word_chars, n_words) / 5.5))", 0.4, 0.7
    ),
    QualityRule(
        "endless_sentences",
        "nullif(n_words, 0) / (1 + n_stops + n_exclamations)",
        40,
        100,
    ),
    QualityRule("dominant_word", "try_divide(top_word_count - 1, n_words)", 0.12, 0.25),
    QualityRule("stutter", "try_divide(n_doubled_words, n_words)", 0.05, 0.25),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.1, 0.4),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.05, 0.2),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text and each rule's accuracy per class."""

    rules: Sequence[QualityRule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds and the log-odds weights of positive and negative votes.

        Rules that are no better than chance get zero weight rather than an inverted one. Otherwise
        a corpus with no bad texts could be split on any feature that the rules agree on.
        """
        sensitivity = self.accuracy_on_good
        specificity = self.accuracy_on_bad
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(sensitivity / (1 - specificity)).clip(min=0),
            np.log((1 - sensitivity) / specificity).clip(max=0),
        )

    def probability(self) -> Column:
        """Return the posterior probability that a row's text is good."""
        prior_log_odds, pos_weights, neg_weights = self.weights()
        log_odds = lit(prior_log_odds)
        for rule, pos_weight, neg_weight in zip(
            self.rules, pos_weights.tolist(), neg_weights.tolist()
        ):
            log_odds += get(lit([neg_weight, 0.0, pos_weight]), rule.vote() + 1)
        return 1 / (1 + exp(-log_odds))


def apply_quality_rules(
    signals: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``base_failed``, ``quality_probability`` and ``kept`` to the output of ``with_signals``.

    A text fails the base check if it has fewer than ten words (including null and empty texts) or
    more than 20% of its words are in repeated n-grams. Other texts are kept if their probability
    is at least ``threshold``. The model is fitted on all rows, including duplicates. If every rule
    abstains, the probability equals the class prior.

    ``signals`` is scanned twice. It is small without the text column and best materialized first.
    """
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    probability = fit_label_model(signals, rules).probability()
    scored = signals.withColumns(
        {"base_failed": base_failed, "quality_probability": probability}
    )
    meets_threshold = col("quality_probability") >= threshold
    return scored.withColumn("kept", ~col("base_failed") & meets_threshold)


def fit_label_model(
    signals: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> LabelModel:
    """Fit the label model on all rows. EM needs only the vote pattern counts aggregated by Spark."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules can vote")
    votes = [rule.vote().alias(f"vote_{i}") for i, rule in enumerate(rules)]
    *votes, counts = (
        column.to_numpy() for column in signals.groupBy(*votes).count().toArrow()
    )
    pos_votes = np.equal(votes, 1).astype(float)
    neg_votes = np.equal(votes, -1).astype(float)

    def estimate_accuracy(
        correct: np.ndarray, incorrect: np.ndarray, prior: float
    ) -> np.ndarray:
        return (correct + prior * _PRIOR_TEXTS) / (correct + incorrect + _PRIOR_TEXTS)

    # Initialize the posterior by halving it for each negative vote.
    posterior = 0.5 ** neg_votes.sum(axis=0)
    for _ in range(_MAX_ITERATIONS):
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        model = LabelModel(
            rules,
            (good_counts.sum() + 1) / (counts.sum() + 2),
            estimate_accuracy(
                pos_votes @ good_counts, neg_votes @ good_counts, _PRIOR_ON_GOOD
            ),
            estimate_accuracy(
                neg_votes @ bad_counts, pos_votes @ bad_counts, _PRIOR_ON_BAD
            ),
        )
        prior_log_odds, pos_weights, neg_weights = model.weights()
        previous = posterior
        posterior = 1 / (
            1
            + np.exp(
                -(prior_log_odds + pos_weights @ pos_votes + neg_weights @ neg_votes)
            )
        )
        if np.abs(posterior - previous).max(initial=0) < _TOLERANCE:
            break
    return model
