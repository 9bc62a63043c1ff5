"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., ICML 2017)."""

from typing import NamedTuple

import numpy as np

HIDDEN_UNITS = 32

_STEPS = 3000
_BATCH_SIZE = 128
_LEARNING_RATE = 0.005
_WEIGHT_PENALTY = 0.003
_TEMPERATURES = np.geomspace(1 / 4, 16, 121)

# Clip standardized features to this magnitude so that out-of-distribution text can't cause extreme activations.
_FEATURE_LIMIT = 8


class Network(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def standardized(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features - self.centre) / self.scale, -_FEATURE_LIMIT, _FEATURE_LIMIT
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        # Unlike matmul, these sums give identical results regardless of how rows are batched.
        hidden = (
            np.einsum("nf,fh->nh", self.standardized(features), self.hidden_weights)
            + self.hidden_bias
        )
        return (np.maximum(hidden, 0) * self.output_weights).sum(
            axis=1
        ) + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Minimize L2-regularized log loss with Adam. If either class is missing, the network predicts the smoothed prior."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    prior_logit = np.array(
        [np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))]
    )
    weights = [
        rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS)),
        *np.zeros((2, HIDDEN_UNITS)),
        prior_logit,
    ]
    if len(np.unique(labels)) < 2:
        return Network(np.zeros(num_features), np.ones(num_features), *weights)

    network = Network(features.mean(axis=0), features.std(axis=0) + 1e-6, *weights)
    inputs = network.standardized(features)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, m, v, grad in zip(
            weights,
            first_moments,
            second_moments,
            _compute_gradients(network, inputs[batch_indices], labels[batch_indices]),
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def _compute_gradients(
    network: Network, inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden = np.maximum(inputs @ network.hidden_weights + network.hidden_bias, 0)
    errors = (
        _sigmoid(hidden @ network.output_weights + network.output_bias) - labels
    ) / len(labels)
    hidden_errors = np.outer(errors, network.output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors + _WEIGHT_PENALTY * network.hidden_weights,
        hidden_errors.sum(axis=0),
        hidden.T @ errors + _WEIGHT_PENALTY * network.output_weights,
        errors.sum(keepdims=True),
    ]


def calibrate_temperature(
    network: Network, features: np.ndarray, labels: np.ndarray
) -> Network:
    """Select the temperature that minimizes log loss on held-out data.

    Platt's smoothed targets prevent overconfidence when a small holdout set is classified perfectly.
    """
    num_positives = labels.sum()
    if num_positives in (0, len(labels)):
        return network
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    logits = network.logits(features) / _TEMPERATURES[:, None]
    losses = (np.logaddexp(0, logits) - targets * logits).mean(axis=1)
    return network._replace(temperature=float(_TEMPERATURES[losses.argmin()]))
