"""Generative label model that estimates the probability a document is positive from noisy voters.

The true label is latent. Each voter (labelling function) fires with a probability that depends on the label and on
one other voter, so correlated voters are not double-counted (Friedman, Geiger and Goldszmidt, "Bayesian
network classifiers", 1997). Expectation maximisation learns the probabilities and the dependency tree.
Fitting only needs the frequency of each vote pattern in the corpus, which is aggregated in Spark.
"""

from dataclasses import dataclass

import numpy as np

# There are at most 2 ** MAX_VOTERS vote patterns, regardless of corpus size.
MAX_VOTERS = 18
MAX_STEPS = 200
# Prior firing rates on negative and positive documents, weighted as a pseudo-count of one document.
PRIOR_FIRING_RATES = np.array([0.002, 0.2])


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    ``firing[label, voter, vote]`` is the probability that a voter fires given the label and its parent's vote.
    The root of the tree has parent -1. ``accuracies`` holds each voter's precision, and ``correlations`` holds
    the pairwise mutual information between voters, conditional on the label.
    """

    positive_share: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability of the positive label for each bit mask of voters that fired."""
        votes = unpack_votes(patterns, len(self.parents))
        firing_probs = self.firing[
            :, np.arange(len(self.parents)), _parent_votes(votes, self.parents)
        ]
        log_prob_negative, log_prob_positive = np.log(
            np.where(votes, firing_probs, 1 - firing_probs)
        ).sum(axis=2)
        log_odds = (
            log_prob_positive
            - log_prob_negative
            + np.log(self.positive_share / (1 - self.positive_share))
        )
        return logistic(log_odds)


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, trusted: np.ndarray
) -> LabelModel:
    """Fit the model to the per-pattern ``counts`` of unlabelled, known negative and known positive documents.

    Labelled documents are optional. Initialisation assumes that each ``trusted`` voter is right 75% of the time.
    """
    votes = unpack_votes(patterns, len(trusted))
    unlabelled_counts, *labelled_counts = counts.T
    posterior = 1 - 0.99 * 0.25 ** (votes @ trusted)
    for _ in range(MAX_STEPS):
        model = _maximise_likelihood(
            votes,
            labelled_counts + unlabelled_counts * np.array([1 - posterior, posterior]),
        )
        previous_posterior = posterior
        posterior = model.posterior(patterns)
        if np.allclose(previous_posterior, posterior, rtol=0, atol=1e-6):
            break
    return model


def unpack_votes(patterns: np.ndarray, num_voters: int) -> np.ndarray:
    return patterns[:, None] >> np.arange(num_voters) & 1


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _maximise_likelihood(votes: np.ndarray, expected_counts: np.ndarray) -> LabelModel:
    """Run the M-step: estimate the model from the document counts in ``expected_counts[label, pattern]``."""
    correlations = sum(
        _mutual_information(votes, label_counts) for label_counts in expected_counts
    ) / (expected_counts.sum() + 1)
    parents = _maximum_spanning_tree(correlations)
    parent_one_hot = _parent_votes(votes, parents)[..., None] == (0, 1)
    fired_counts = np.tensordot(expected_counts, parent_one_hot * votes[..., None], 1)
    total_counts = np.tensordot(expected_counts, parent_one_hot, 1)
    marginal_rates = (fired_counts.sum(axis=2) + PRIOR_FIRING_RATES[:, None]) / (
        total_counts.sum(axis=2) + 1
    )
    return LabelModel(
        positive_share=(expected_counts[1].sum() + 0.1) / (expected_counts.sum() + 1),
        parents=parents,
        firing=(fired_counts + marginal_rates[..., None]) / (total_counts + 1),
        accuracies=(fired_counts[1].sum(axis=1) + 0.5)
        / (fired_counts.sum(axis=(0, 2)) + 1),
        correlations=correlations,
    )


def _mutual_information(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the pairwise mutual information between voters, scaled by the number of documents."""
    total = np.zeros((votes.shape[1],) * 2)
    for x in (votes, 1 - votes):
        for y in (votes, 1 - votes):
            joint_counts = (x.T * counts) @ y
            independent_counts = np.outer(counts @ x, counts @ y) / (
                counts.sum() + 1e-12
            )
            total += joint_counts * np.log(
                (joint_counts + 1e-12) / (independent_counts + 1e-12)
            )
    return total


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0."""
    parents = np.full(len(weights), -1)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        parent, child = divmod(
            np.where(np.outer(in_tree, ~in_tree), weights, -np.inf).argmax(),
            len(weights),
        )
        parents[child], in_tree[child] = parent, True
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)
