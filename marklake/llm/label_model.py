"""Label model for weak supervision, following data programming (Ratner et al., 2016).

The inputs are aggregated: one row per distinct pattern, with its number of candidates.
"""

import numpy as np

# The prior accuracy is 16 correct votes out of 20. Accuracies are clipped so that no labeler
# outweighs two others and none is treated as worse than chance.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_ACCURACY_BOUNDS = (0.6, 0.95)


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation over votes of 1, -1 or 0."""
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(1000):
        posteriors = posterior(votes, accuracies)[:, None]
        n_correct = counts @ np.where(
            votes > 0, posteriors, (1 - posteriors) * (votes < 0)
        )
        updated = (n_correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES)
        accuracies, previous = updated.clip(*_ACCURACY_BOUNDS), accuracies
        if np.allclose(accuracies, previous, rtol=0, atol=1e-9):
            break
    return accuracies


def posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability that each span is positive, assuming independent labeler errors."""
    return _sigmoid(votes @ log_odds(accuracies))


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to log-odds, which serve as vote weights."""
    return np.log(probabilities / (1 - probabilities))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression by damped Newton steps, regularised towards ``prior``."""
    coefficients = prior.astype(float)
    for _ in range(200):
        fitted = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (fitted - labels)) + coefficients - prior
        hessian = (features.T * (weights * fitted * (1 - fitted))) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
