"""Weak supervision: estimate labeler accuracy without ground truth, then train a classifier on the soft labels."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from martsmith.llm.logistic import fit_logistic, logit, sigmoid

# Labeler agreement only identifies the model up to a label flip. These bounds break the symmetry by assuming that
# labelers are better than chance and that a candidate with no positive votes is more likely negative.
ACCURACY_LIMITS = (0.6, 0.99)
PREVALENCE_LIMITS = (0.15, 0.45)
INITIAL_ACCURACY, INITIAL_PREVALENCE = 0.8, 0.3

# Pseudo-count, in candidates, used to smooth the estimates towards their initial values.
_PRIOR_COUNT = 20
_CLASSIFIER_PENALTY = 1.0


class LabelModel(NamedTuple):
    """The fraction of positive candidates in each group and the probability that each labeler's vote is correct."""

    prevalence: np.ndarray
    accuracy: np.ndarray

    def log_odds(self) -> np.ndarray:
        return logit(np.concatenate([self.prevalence, self.accuracy]))

    def posterior(self, groups: np.ndarray, votes: np.ndarray) -> np.ndarray:
        return sigmoid(np.hstack([groups, votes]) @ self.log_odds())


def fit_label_model(
    groups: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit the label model on distinct vote patterns using expectation-maximisation (Dawid and Skene, 1979).

    Each row has a one-hot encoded group, votes of 1, -1 or 0 (abstain), and the count of candidates with that pattern.
    """
    model = LabelModel(
        np.full(groups.shape[1], INITIAL_PREVALENCE),
        np.full(votes.shape[1], INITIAL_ACCURACY),
    )
    for _ in range(500):
        expected_positives = counts * model.posterior(groups, votes)
        expected_correct = expected_positives @ (votes > 0) + (
            counts - expected_positives
        ) @ (votes < 0)
        previous_model = model
        model = LabelModel(
            np.clip(
                _smoothed_rate(
                    expected_positives @ groups, counts @ groups, INITIAL_PREVALENCE
                ),
                *PREVALENCE_LIMITS,
            ),
            np.clip(
                _smoothed_rate(
                    expected_correct, counts @ (votes != 0), INITIAL_ACCURACY
                ),
                *ACCURACY_LIMITS,
            ),
        )
        if np.allclose(previous_model.log_odds(), model.log_odds(), atol=1e-7):
            break
    return model


def fit_end_classifier(
    model: LabelModel,
    groups: np.ndarray,
    votes: np.ndarray,
    auxiliary_features: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression weights for groups, votes and auxiliary features on the label model's probabilities.

    The label model's log-odds serve as the prior, so weights keep those values where the corpus has no evidence.
    """
    prior = np.concatenate([model.log_odds(), np.zeros(auxiliary_features.shape[1])])
    features = np.hstack([groups, votes, auxiliary_features])
    return fit_logistic(
        features, model.posterior(groups, votes), counts, _CLASSIFIER_PENALTY, prior
    )


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior_rate: float
) -> np.ndarray:
    return (successes + _PRIOR_COUNT * prior_rate) / (trials + _PRIOR_COUNT)
