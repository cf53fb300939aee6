"""Small logistic models, fitted on bounded samples that fit in one machine's memory."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Calibration:
    """A sigmoid that maps scores to probabilities, with its log loss on the calibration data."""

    slope: float
    intercept: float
    loss: float

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each score."""
        return sigmoid(self.slope * scores + self.intercept)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_sparse_softmax(
    features: np.ndarray,
    labels: np.ndarray,
    n_classes: int,
    l1_penalty: float,
    n_steps: int = 1000,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an L1-regularized multinomial regression and return its sparse weights and intercepts.

    Uses accelerated proximal gradient descent.
    """
    design = np.column_stack([features, np.ones(len(features))]).astype(np.float32)
    one_hot = np.eye(n_classes, dtype=np.float32)[labels]
    step_size = 2 * len(design) / _largest_eigenvalue(design)
    shrinkage = np.append(np.full(features.shape[1], step_size * l1_penalty), 0).astype(
        np.float32
    )[:, None]
    weights = lookahead = np.zeros((design.shape[1], n_classes), np.float32)
    for step in range(n_steps):
        updated = lookahead - step_size / len(design) * (
            design.T @ (softmax(design @ lookahead) - one_hot)
        )
        thresholded = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        weights, lookahead = thresholded, thresholded + step / (step + 3) * (
            thresholded - weights
        )
    return weights[:-1].astype(float), weights[-1].astype(float)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes the negative log-likelihood on held-out data."""

    def loss(temperature: float) -> float:
        true_class_probs = softmax(logits / temperature)[np.arange(len(labels)), labels]
        return -np.log(np.maximum(true_class_probs, 1e-12)).sum()

    return float(min(np.geomspace(0.2, 5, 57), key=loss))


def fit_sigmoid(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit a probability calibration to held-out scores using Platt scaling.

    Labels are smoothed with one pseudo-example per class, so the fit stays finite on perfectly
    separable scores and predicts 0.5 when there are no examples.
    """
    n_positive = np.count_nonzero(labels)
    n_negative = np.count_nonzero(labels == 0)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([scores, np.ones(len(scores))])

    def loss(params: np.ndarray) -> float:
        logits = design @ params
        return (np.logaddexp(0, logits) - targets * logits).sum()

    params = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ params)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + 1e-9 * np.eye(
            2
        )
        newton_step = np.linalg.solve(hessian, design.T @ (targets - probs))
        params = min(
            (params + newton_step / 2**n_halvings for n_halvings in range(6)), key=loss
        )
    return Calibration(*params.tolist(), float(loss(params)))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Apply the logistic function element-wise."""
    return np.exp(-np.logaddexp(0, -logits))


def _largest_eigenvalue(design: np.ndarray) -> float:
    vector = np.ones(design.shape[1], design.dtype)
    for _ in range(20):
        vector = design.T @ (design @ (vector / np.linalg.norm(vector)))
    return float(np.linalg.norm(vector))
