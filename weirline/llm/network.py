"""A small two-layer neural network for binary classification, calibrated with temperature scaling."""

from typing import NamedTuple

import numpy as np

_BATCH_SIZE = 128
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 0.001
_CALIBRATION_STRIDE = 5


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _scale_features(
    features: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    """Standardise the features and soft-clip them with tanh, so that outliers can't dominate the hidden layer."""
    return 2 * np.tanh((features - mean) / (2 * std))


class MLPClassifier(NamedTuple):
    """A binary classifier with scaled inputs, one ReLU hidden layer and a temperature-scaled output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        hidden = np.maximum(
            _scale_features(features, self.centre, self.spread) @ self.hidden_weights
            + self.hidden_bias,
            0,
        )
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss (Guo et al., 2017).

    Labels are smoothed as in Platt scaling. Otherwise a small, perfectly classified set would drive it to zero.
    """
    num_positives = labels.sum()
    num_negatives = (1 - labels).sum()
    targets = labels * (num_positives + 1) / (num_positives + 2) + (1 - labels) / (
        num_negatives + 2
    )

    def log_loss(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        ).sum()

    return float(min(np.geomspace(0.1, 10, 201), key=log_loss)) if len(labels) else 1.0


def _compute_gradients(
    params: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = params
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    output_errors = (_sigmoid(hidden @ output_weights + output_bias) - labels) / len(
        labels
    )
    hidden_errors = np.outer(output_errors, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
        hidden_errors.sum(axis=0),
        hidden.T @ output_errors + _WEIGHT_DECAY * output_weights,
        output_errors.sum(keepdims=True),
    ]


def train_network(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_size: int = 32,
    num_steps: int = 3000,
    seed: int = 0,
) -> MLPClassifier:
    """Train with Adam on 80% of the rows and fit the temperature on the holdout set. Labels must be in [0, 1].

    If there are no rows, the returned model always predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    params = [
        rng.normal(0, num_features**-0.5, (num_features, hidden_size)),
        np.zeros(hidden_size),
        np.zeros(hidden_size),
        np.zeros(1),
    ]
    if not len(labels):
        return MLPClassifier(np.zeros(num_features), np.ones(num_features), *params)
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-3
    train_inputs = _scale_features(features[~is_holdout], mean, std)
    train_labels = labels[~is_holdout]

    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(train_labels), size=_BATCH_SIZE)
        step_size = (
            _LEARNING_RATE
            * (1 - step / (num_steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = _compute_gradients(
            params, train_inputs[batch_indices], train_labels[batch_indices]
        )
        for param, first_moment, second_moment, gradient in zip(
            params, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    model = MLPClassifier(mean, std, *params)
    return model._replace(
        temperature=fit_temperature(
            model.logits(features[is_holdout]), labels[is_holdout]
        )
    )
