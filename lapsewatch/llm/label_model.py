"""Weak-supervision label model that estimates rule accuracies from vote agreement alone (Dawid and Skene, 1979)."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1

# These priors initialise and smooth the estimates, with a pseudo-count of a few documents. This
# keeps small or imbalanced corpora from producing accuracies of 0 or 1.
PRIOR_ON_GOOD = 0.99
PRIOR_ON_BAD = 0.3
PRIOR_GOOD_SHARE = 0.8
PRIOR_DOCUMENTS = 5.0
MAX_ITERATIONS, TOLERANCE = 200, 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad ones, excluding abstentions."""

    good_share: float
    on_good: Sequence[float]
    on_bad: Sequence[float]

    def evidence(self) -> list[dict[int, float]]:
        """Return the log-likelihood ratio (good versus bad) of each vote, per rule."""
        return [
            {
                GOOD: math.log(sensitivity / (1 - specificity)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - sensitivity) / specificity),
            }
            for sensitivity, specificity in zip(self.on_good, self.on_bad)
        ]

    def prior_log_odds(self) -> float:
        """Return the log odds that a document is good when every rule abstains."""
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = lit(self.prior_log_odds())
        for rule_index, weights in enumerate(self.evidence()):
            log_odds += (
                when(votes[rule_index] == GOOD, weights[GOOD])
                .when(votes[rule_index] == BAD, weights[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], num_rules: int
) -> LabelModel:
    """Fit the label model by expectation-maximisation on document counts per vote pattern."""
    pattern_counts = dict(sorted(pattern_counts.items()))
    model = LabelModel(
        PRIOR_GOOD_SHARE, [PRIOR_ON_GOOD] * num_rules, [PRIOR_ON_BAD] * num_rules
    )
    posteriors = _e_step(model, pattern_counts)
    for _ in range(MAX_ITERATIONS):
        model = _m_step(pattern_counts, posteriors, num_rules)
        prev_posteriors, posteriors = posteriors, _e_step(model, pattern_counts)
        if all(
            abs(new - old) < TOLERANCE for new, old in zip(posteriors, prev_posteriors)
        ):
            break
    return model


def _e_step(
    model: LabelModel, pattern_counts: Mapping[tuple[int, ...], int]
) -> list[float]:
    rule_weights = model.evidence()
    prior = model.prior_log_odds()
    log_odds = (
        prior + sum(weights[vote] for weights, vote in zip(rule_weights, votes))
        for votes in pattern_counts
    )
    return [(1 + math.tanh(value / 2)) / 2 for value in log_odds]


def _m_step(
    pattern_counts: Mapping[tuple[int, ...], int],
    posteriors: Sequence[float],
    num_rules: int,
) -> LabelModel:
    votes_on_good, votes_on_bad = (
        [dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in range(num_rules)]
        for _ in range(2)
    )
    expected_good_count = 0.0
    for (votes, doc_count), posterior in zip(pattern_counts.items(), posteriors):
        expected_good_count += doc_count * posterior
        for rule_index, vote in enumerate(votes):
            votes_on_good[rule_index][vote] += doc_count * posterior
            votes_on_bad[rule_index][vote] += doc_count * (1 - posterior)
    sensitivities = [
        _smoothed_rate(counts[GOOD], counts[GOOD] + counts[BAD], PRIOR_ON_GOOD)
        for counts in votes_on_good
    ]
    specificities = [
        _smoothed_rate(counts[BAD], counts[GOOD] + counts[BAD], PRIOR_ON_BAD)
        for counts in votes_on_bad
    ]
    # Clamp to chance level: a rule may be uninformative, but its votes are never inverted.
    specificities = [
        max(specificity, 1 - sensitivity)
        for sensitivity, specificity in zip(sensitivities, specificities)
    ]
    return LabelModel(
        _smoothed_rate(
            expected_good_count, sum(pattern_counts.values()), PRIOR_GOOD_SHARE
        ),
        sensitivities,
        specificities,
    )


def _smoothed_rate(count: float, total: float, prior: float) -> float:
    return (count + PRIOR_DOCUMENTS * prior) / (total + PRIOR_DOCUMENTS)
