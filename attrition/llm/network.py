"""A two-layer network in NumPy, for models that are fitted on a bounded sample and applied inside tasks."""

from dataclasses import dataclass

import numpy as np

_BATCH_ROWS = 256
_MOMENTUM, _SMOOTHING = 0.9, 0.999
_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class Network:
    """A hidden layer of rectified units, then a softmax whose logits are divided by `temperature`."""

    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_biases: np.ndarray
    temperature: float = 1.0

    @classmethod
    def constant(cls, width: int, logits: list[float]) -> "Network":
        """A network that gives the same logits for any `width` features."""
        return cls(
            np.zeros((width, 1)),
            np.zeros(1),
            np.zeros((1, len(logits))),
            np.array(logits),
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        *,
        hidden_units: int,
        steps: int,
        penalty: float,
        seed: int,
        rate: float = 0.01,
    ) -> "Network":
        """Minimise the cross-entropy against each row's class probabilities, plus an L2 `penalty`, with Adam."""
        random = np.random.default_rng(seed)
        # One scale for all features, so that those which hardly vary are not blown up into noise.
        centre = features.mean(axis=0)
        scale = float(np.sqrt(features.var(axis=0).mean())) or 1.0
        inputs = ((features - centre) / scale).astype(np.float32)
        targets = targets.astype(np.float32)
        layers = []
        for fan_in, fan_out in (
            (inputs.shape[1], hidden_units),
            (hidden_units, targets.shape[1]),
        ):
            layers += [
                random.normal(0, fan_in**-0.5, (fan_in, fan_out)),
                np.zeros(fan_out),
            ]
        layers = [layer.astype(np.float32) for layer in layers]

        means, squares = ([np.zeros_like(layer) for layer in layers] for _ in range(2))
        for step in range(1, steps + 1):
            rows = random.integers(len(inputs), size=_BATCH_ROWS)
            size = (
                rate
                * (1 - step / (steps + 1))
                * (1 - _SMOOTHING**step) ** 0.5
                / (1 - _MOMENTUM**step)
            )
            gradients = cls(*layers)._gradients(inputs[rows], targets[rows], penalty)
            for layer, gradient, mean, square in zip(layers, gradients, means, squares):
                mean += (1 - _MOMENTUM) * (gradient - mean)
                square += (1 - _SMOOTHING) * (gradient**2 - square)
                layer -= size * mean / (np.sqrt(square) + 1e-8)
        weights = layers[0].astype(np.float64) / scale
        return cls(weights, layers[1] - centre @ weights, *layers[2:])

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._hidden(features) @ self.output_weights + self.output_biases

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return np.exp(self.log_probabilities(features))

    def log_probabilities(self, features: np.ndarray) -> np.ndarray:
        return _log_softmax(self.logits(features) / self.temperature)

    def _hidden(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.hidden_weights + self.hidden_biases, 0)

    def _gradients(
        self, features: np.ndarray, targets: np.ndarray, penalty: float
    ) -> list[np.ndarray]:
        hidden = self._hidden(features)
        errors = (
            np.exp(_log_softmax(hidden @ self.output_weights + self.output_biases))
            - targets
        ) / len(features)
        hidden_errors = errors @ self.output_weights.T * (hidden > 0)
        return [
            features.T @ hidden_errors + penalty * self.hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + penalty * self.output_weights,
            errors.sum(axis=0),
        ]


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """The temperature of least cross-entropy, for the logits of rows that a network was not fitted on."""
    losses = [
        -(targets * _log_softmax(logits / temperature)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
