"""Estimate labeler accuracy without ground truth, using expectation-maximisation (Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np

# Prior accuracy of each labeler, and its weight in pseudo-votes. The prior breaks the symmetry between the classes
# and regularises the estimates for labelers that rarely overlap with others.
_PRIOR_ACCURACY = 0.85
_PRIOR_VOTE_COUNT = 20
_NUM_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """Estimated vote accuracy for each candidate group and labeler."""

    accuracies: np.ndarray

    def posteriors(self, groups: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class posterior for each row of votes (1, 0 or -1), assuming a uniform class prior."""
        log_odds = (
            votes * np.log(self.accuracies / (1 - self.accuracies))[groups]
        ).sum(axis=1)
        return 1 / (1 + np.exp(-log_odds))


def fit_label_model(
    groups: np.ndarray, votes: np.ndarray, counts: np.ndarray, group_count: int
) -> LabelModel:
    """Fit a label model on the distinct vote patterns in each group, weighted by their candidate counts."""
    model = LabelModel(np.full((group_count, votes.shape[1]), _PRIOR_ACCURACY))
    group_weights = (groups == np.arange(group_count)[:, None]) * counts
    # Ignore rows with a single vote: without overlap, a vote gives no evidence of its labeler's accuracy.
    has_overlap = (votes != 0) & (np.count_nonzero(votes, axis=1) > 1)[:, None]
    for _ in range(_NUM_ITERATIONS):
        posteriors = model.posteriors(groups, votes)[:, None]
        expected_correct = group_weights @ (
            np.where(votes > 0, posteriors, 1 - posteriors) * has_overlap
        )
        model = LabelModel(
            (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTE_COUNT)
            / (group_weights @ has_overlap + _PRIOR_VOTE_COUNT)
        )
    return model
