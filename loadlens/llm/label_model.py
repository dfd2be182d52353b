"""Weak supervision from labeler votes, using only the count of each vote combination and no ground truth.

Expectation-maximisation (Dawid and Skene, 1979) estimates each labeler's vote distribution on positive and negative
examples. The resulting soft labels train a logistic classifier, which can also use features that no labeler sees.
"""

from itertools import product
from typing import NamedTuple

import numpy as np

# Prior probabilities of a labeler voting -1, 0 and 1 on negative and positive examples.
PRIOR_VOTES = np.array([[0.30, 0.65, 0.05], [0.03, 0.52, 0.45]])
# The prior's weight is a fixed pseudocount plus a fraction of all examples. Without the fraction, a large
# single-class corpus would be split into two spurious classes.
PRIOR_CASES, PRIOR_SHARE = 20.0, 0.1
RIDGE = 0.01


class LabelModel(NamedTuple):
    """The positive class rate (``positives``) and vote probabilities indexed by ``[labeler, class, vote + 1]``."""

    positives: float
    vote_chances: np.ndarray

    def joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint probability of each row of votes with the negative and with the positive class."""
        likelihoods = self.vote_chances[np.arange(votes.shape[1]), :, votes + 1]
        return likelihoods.prod(axis=1) * [1 - self.positives, self.positives]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        joint = self.joint(votes)
        return joint[:, 1] / joint.sum(axis=1)

    def reliabilities(self) -> np.ndarray:
        """Return each labeler's estimated accuracy, excluding abstentions."""
        joint = self.vote_chances * np.array([[1 - self.positives], [self.positives]])
        correct = joint[:, 0, 0] + joint[:, 1, 2]
        incorrect = joint[:, 0, 2] + joint[:, 1, 0]
        return correct / (correct + incorrect)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> LabelModel:
    """Fit the maximum a posteriori model to distinct rows of ``votes``, weighted by ``counts``."""
    prior_weight = (PRIOR_CASES + PRIOR_SHARE * counts.sum()) / 2
    one_hot_votes = np.eye(3)[votes + 1]
    model = LabelModel(0.5, np.tile(PRIOR_VOTES, (votes.shape[1], 1, 1)))
    for _ in range(iterations):
        posterior = model.posterior(votes)
        class_counts = counts[:, None] * np.column_stack([1 - posterior, posterior])
        vote_counts = (
            np.einsum("rc,rlv->lcv", class_counts, one_hot_votes)
            + prior_weight * PRIOR_VOTES
        )
        positive_rate = (class_counts[:, 1].sum() + prior_weight) / (
            counts.sum() + 2 * prior_weight
        )
        model = LabelModel(
            positive_rate, vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
    return model


def fit_classifier(
    model: LabelModel, votes: np.ndarray, extra_features: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights, ordered as intercept, positive votes, negative votes and extra features.

    A few pseudo-examples from the label model are added so that unobserved vote combinations get sensible scores.
    """
    vote_combinations = np.array(list(product((-1, 0, 1), repeat=votes.shape[1])))
    counts = np.concatenate(
        [counts, PRIOR_CASES * model.joint(vote_combinations).sum(axis=1)]
    )
    extra_features = np.vstack(
        [extra_features, np.zeros((len(vote_combinations), extra_features.shape[1]))]
    )
    votes = np.vstack([votes, vote_combinations])
    features = np.column_stack(
        [np.ones(len(votes)), votes > 0, votes < 0, extra_features]
    )
    labels = model.posterior(votes)

    weights = np.zeros(features.shape[1])
    for _ in range(30):
        predicted = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (counts * (predicted - labels)) + RIDGE * weights
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + RIDGE * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
    return weights
