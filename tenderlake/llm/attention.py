"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Only bags have labels. A dense layer encodes each instance, attention pools the instances in a bag,
and a logistic unit scores the result. Bags are represented as offsets into one instance matrix.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tenderlake.llm.arrays import lengths_to_offsets, owners, concat_ranges

# Adam's beta1, beta2 and epsilon, using the defaults from the original paper.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_STABILISER = 1e-8


@dataclass(frozen=True)
class TrainingSettings:
    """Network dimensions and training hyperparameters."""

    encoding_units: int = 32
    attention_units: int = 16
    steps: int = 800
    batch_bags: int = 128
    learning_rate: float = 0.01
    weight_decay: float = 1e-3
    seed: int = 42


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Activations(NamedTuple):
    """Forward pass outputs. The first four are per instance and the last two are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention(NamedTuple):
    """Parameters of the gated attention network."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_features: int, settings: TrainingSettings
    ) -> "GatedAttention":
        """Initialize random hidden layers and a zero output layer, so every bag scores 0.5."""
        rng = np.random.default_rng(settings.seed)
        encoding_dim = settings.encoding_units
        attention_dim = settings.attention_units
        shapes = [
            (num_features, encoding_dim),
            (encoding_dim, attention_dim),
            (encoding_dim, attention_dim),
            (attention_dim,),
        ]
        encoder, *attention = (
            rng.normal(0, shape[0] ** -0.5, shape) for shape in shapes
        )
        return cls(
            encoder,
            np.zeros(encoding_dim),
            *attention,
            np.zeros(encoding_dim),
            np.zeros(1)
        )

    def forward(self, offsets: np.ndarray, instances: np.ndarray) -> Activations:
        """Run the forward pass to score each bag. Bags must be non-empty."""
        starts = offsets[:-1]
        bag_indices = owners(offsets)
        encoded = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = sigmoid(encoded @ self.gate)
        relevance = (content * gate) @ self.relevance
        attention = np.exp(
            relevance - np.maximum.reduceat(relevance, starts)[bag_indices]
        )
        attention /= np.add.reduceat(attention, starts)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = sigmoid(pooled @ self.output + self.output_bias)
        return Activations(encoded, content, gate, attention, pooled, scores)

    def gradient(
        self, offsets: np.ndarray, instances: np.ndarray, labels: np.ndarray
    ) -> "GatedAttention":
        """Compute the gradient of the mean cross-entropy loss over the bags."""
        encoded, content, gate, attention, pooled, scores = self.forward(
            offsets, instances
        )
        bag_indices = owners(offsets)
        error = (scores - labels) / len(labels)
        weighted_error = error[bag_indices] * attention
        grad_relevance = weighted_error * (
            (encoded - pooled[bag_indices]) @ self.output
        )
        grad_gated = np.outer(grad_relevance, self.relevance)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_via_attention = grad_content @ self.content.T + grad_gate @ self.gate.T
        grad_encoder = (np.outer(weighted_error, self.output) + grad_via_attention) * (
            1 - encoded**2
        )
        return GatedAttention(
            instances.T @ grad_encoder,
            grad_encoder.sum(axis=0),
            encoded.T @ grad_content,
            encoded.T @ grad_gate,
            (content * gate).T @ grad_relevance,
            pooled.T @ error,
            error.sum(keepdims=True),
        )


def train(
    offsets: np.ndarray,
    instances: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    settings: TrainingSettings,
) -> GatedAttention:
    """Train a network with Adam on mini-batches of bags sampled in proportion to `weights`."""
    network = GatedAttention.untrained(instances.shape[1], settings)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    rng = np.random.default_rng(settings.seed)
    bag_sizes = np.diff(offsets)
    for step in range(1, settings.steps + 1):
        bags = rng.choice(
            len(bag_sizes), settings.batch_bags, p=weights / weights.sum()
        )
        batch = instances[concat_ranges(offsets[bags], bag_sizes[bags])]
        grads = network.gradient(
            lengths_to_offsets(bag_sizes[bags]), batch, labels[bags]
        )
        bias_correction = np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        step_size = (
            settings.learning_rate * bias_correction * (1 - (step - 1) / settings.steps)
        )
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            grad += settings.weight_decay * param
            first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + _STABILISER)
    return network
