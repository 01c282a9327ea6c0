"""Quality filtering by weak supervision, using only DataFrame operations.

Each rule labels a text good or bad, or abstains. Expectation-maximization estimates each rule's
accuracy from the agreement between rules, without ground-truth labels (Dawid and Skene, 1979;
Ratner et al., 2016). Texts are filtered on their posterior probability of being good given all
votes, so a single noisy rule cannot reject one.

Abstentions carry no evidence: short or caseless texts get fewer votes but are not penalized.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.corpus import document_key, text_or_empty, exclude_documents
from playmart.llm.text_signals import with_signals
from playmart.sources.storage import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# The model is fitted on the counts of vote patterns, of which there are at most 3 ** MAX_RULES.
MAX_RULES = 12

# Priors and their weight as a pseudo-count of texts. They identify which of the two latent classes
# is the good one, and keep a corpus with no bad texts from being split into two classes.
_PRIOR_GOOD_FRACTION = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.98
_PRIOR_ACCURACY_ON_BAD = 0.4
_PRIOR_PSEUDO_COUNT = 20
_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates over the ``text_signals`` columns. The rule abstains if neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return F.expr(
            f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"
        )


def build_ratio_rule(
    name: str, count: str, total: str, good_below: float, bad_above: float
) -> Rule:
    """Build a rule for a ratio that should be low. It abstains between the thresholds and on 0/0.

    A bad vote requires the count to exceed its bound by one standard deviation, so that sampling
    noise does not penalize short texts.
    """
    bound = f"{bad_above}D * {total}"
    return Rule(
        name, f"{count} < {good_below}D * {total}", f"{count} > {bound} + sqrt({bound})"
    )


# Based on the heuristics of Raffel et al. (2020) and Rae et al. (2021).
RULES = (
    build_ratio_rule("symbols", "n_symbols", "n_words", 0.02, 0.1),
    build_ratio_rule("non_letters", "n_non_letters", "word_chars", 0.07, 0.1),
    build_ratio_rule("letterless_words", "n_letterless_words", "n_words", 0.05, 0.2),
    build_ratio_rule("marked_words", "n_marked_words", "n_words", 0.3, 0.4),
    build_ratio_rule("capitals", "n_capitals", "word_chars", 0.15, 0.4),
    build_ratio_rule("exclamations", "n_exclamations", "n_words", 0.05, 0.2),
    build_ratio_rule("digits", "n_digits", "word_chars", 0.05, 0.3),
    build_ratio_rule("word_length", "word_chars", "n_words", 6.5, 7.25),
    build_ratio_rule("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.35),
    build_ratio_rule("repeated_phrases", "n_repeat_words", "n_words", 0.1, 0.2),
    build_ratio_rule("doubled_words", "n_doubled_words", "n_words", 0.08, 0.25),
    build_ratio_rule("unfinished_lines", "n_unfinished_lines", "n_lines", 0.1, 0.6),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts and each rule's accuracy on good and on bad texts."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return, for each rule, a map from vote to log-likelihood ratio (good versus bad)."""
        return [
            {
                -1: math.log((1 - acc_good) / acc_bad),
                0: 0.0,
                1: math.log(acc_good / (1 - acc_bad)),
            }
            for acc_good, acc_bad in zip(self.right_on_good, self.right_on_bad)
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Column) -> Column:
        log_odds = F.lit(self.prior_log_odds())
        for rule_index, evidence in enumerate(self.evidence()):
            log_odds += F.lit([evidence[-1], evidence[0], evidence[1]])[
                votes[rule_index] + 1
            ]
        return 1 / (1 + F.exp(-log_odds))


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, signals, ``base_failed``, ``kept``, ``votes`` and ``p_good``.

    A text fails the base check if it has fewer than 10 words (including null or empty text) or more
    than 20% of its words are in repeated n-grams. Otherwise it is kept if ``p_good`` is at least
    ``threshold``. Every row is evaluated regardless of its id, and duplicates get the same result.
    """
    evaluated = _apply_rules(docs, rules, threshold)
    return evaluated.select("doc.doc_id", "*").drop("doc")


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_quality`` marks as ``kept``."""
    return exclude_documents(
        docs, _apply_rules(docs, rules, threshold).filter("NOT kept")
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int, tolerance: float = 1e-6
) -> LabelModel:
    """Fit the maximum a posteriori model by EM, given the number of texts per vote pattern."""
    sorted_patterns = sorted(pattern_counts.items())
    model = _maximization_step([], n_rules)
    for _ in range(_MAX_ITERATIONS):
        evidence, expected_counts = model.evidence(), []
        for votes, count in sorted_patterns:
            log_odds = model.prior_log_odds() + sum(map(dict.get, evidence, votes))
            p_good = (1 + math.tanh(log_odds / 2)) / 2
            expected_counts.append((votes, count * p_good, count * (1 - p_good)))
        prev_model, model = model, _maximization_step(expected_counts, n_rules)
        params = (
            [m.good_share, *m.right_on_good, *m.right_on_bad]
            for m in (prev_model, model)
        )
        if math.dist(*params) < tolerance:
            break
    return model


def _maximization_step(
    expected_counts: list[tuple[tuple[int, ...], float, float]], n_rules: int
) -> LabelModel:
    """Estimate the model parameters from the expected good and bad counts of each vote pattern."""

    def smoothed_rate(hits: float, misses: float, prior: float) -> float:
        return (hits + _PRIOR_PSEUDO_COUNT * prior) / (
            hits + misses + _PRIOR_PSEUDO_COUNT
        )

    acc_good, acc_bad = [], []
    for rule_index in range(n_rules):
        good, bad = ({-1: 0.0, 0: 0.0, 1: 0.0} for _ in range(2))
        for votes, n_good, n_bad in expected_counts:
            good[votes[rule_index]] += n_good
            bad[votes[rule_index]] += n_bad
        acc_good.append(smoothed_rate(good[1], good[-1], _PRIOR_ACCURACY_ON_GOOD))
        # Clamp the accuracy: a rule may be uninformative, but a bad vote must never raise p_good.
        acc_bad.append(
            max(
                smoothed_rate(bad[-1], bad[1], _PRIOR_ACCURACY_ON_BAD), 1 - acc_good[-1]
            )
        )
    n_good, n_bad = (
        sum(pattern[column] for pattern in expected_counts) for column in (1, 2)
    )
    return LabelModel(
        smoothed_rate(n_good, n_bad, _PRIOR_GOOD_FRACTION),
        tuple(acc_good),
        tuple(acc_bad),
    )


def _apply_rules(docs: DataFrame, rules: Sequence[Rule], threshold: float) -> DataFrame:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"the label model takes 1 to {MAX_RULES} rules")
    signals = materialize(with_signals(docs.select(document_key(), text_or_empty())))
    with_votes = signals.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    # Fit only on texts that pass the base check. Duplicates add no evidence, so count each once.
    counts = (
        with_votes.filter(~base_failed)
        .groupBy("votes")
        .agg(F.count_distinct("doc.text_hash"))
    )
    pattern_counts = {tuple(votes): count for votes, count in counts.collect()}
    p_good = fit_label_model(pattern_counts, len(rules)).posterior(F.col("votes"))
    return with_votes.select(
        *signals.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (p_good >= threshold)).alias("kept"),
        "votes",
        p_good.alias("p_good"),
    )
