"""Gated attention for multiple instance learning (Ilse, Tomczak and Welling, 2018).

Only bags have labels. Each instance `x` is encoded as `h = tanh(x E)` and gets the attention weight
`softmax((tanh(h V) * sigmoid(h U)) w)` within its bag. The bag's probability is a logistic
function of the attention-weighted average of its instance encodings.
"""

from typing import NamedTuple

import numpy as np

from paperlake.llm.arrays import Ragged, sigmoid

_ENCODER_DIM = 24
_ATTENTION_DIM = 12

_TRAINING_STEPS = 600
_BATCH_SIZE = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05


class Network(NamedTuple):
    """Model parameters. Also used to hold their gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class ForwardPass(NamedTuple):
    """Forward pass activations. The first four fields are per instance and the rest are per bag."""

    encodings: np.ndarray
    contents: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probabilities: np.ndarray


def forward(network: Network, bags: Ragged) -> ForwardPass:
    """Run the forward pass. Each bag must contain at least one instance."""
    starts, bag_ids = bags.bounds[:-1], bags.rows()
    encodings = np.tanh(bags.values @ network.encoder + network.encoder_bias)
    contents = np.tanh(encodings @ network.content)
    gates = sigmoid(encodings @ network.gate)
    logits = (contents * gates) @ network.attention
    exp_logits = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_ids])
    attention = exp_logits / np.add.reduceat(exp_logits, starts)[bag_ids]
    pooled = np.add.reduceat(encodings * attention[:, None], starts)
    probabilities = sigmoid(pooled @ network.output + network.output_bias)
    return ForwardPass(encodings, contents, gates, attention, pooled, probabilities)


def compute_gradient(network: Network, bags: Ragged, labels: np.ndarray) -> Network:
    """Compute the gradient of the mean cross-entropy loss over the bags."""
    outputs = forward(network, bags)
    bag_ids = bags.rows()
    errors = (outputs.probabilities - labels) / len(labels)
    weighted_errors = errors[bag_ids] * outputs.attention
    grad_logits = weighted_errors * (
        (outputs.encodings - outputs.pooled[bag_ids]) @ network.output
    )
    grad_product = np.outer(grad_logits, network.attention)
    grad_content = grad_product * outputs.gates * (1 - outputs.contents**2)
    grad_gate = grad_product * outputs.contents * outputs.gates * (1 - outputs.gates)
    grad_encoding = (1 - outputs.encodings**2) * (
        np.outer(weighted_errors, network.output)
        + grad_content @ network.content.T
        + grad_gate @ network.gate.T
    )
    return Network(
        encoder=bags.values.T @ grad_encoding,
        encoder_bias=grad_encoding.sum(axis=0),
        content=outputs.encodings.T @ grad_content,
        gate=outputs.encodings.T @ grad_gate,
        attention=grad_logits @ (outputs.contents * outputs.gates),
        output=errors @ outputs.pooled,
        output_bias=errors.sum(keepdims=True),
    )


def fit(bags: Ragged, labels: np.ndarray, seed: int) -> Network:
    """Train with AdamW on random mini-batches. With no bags, the model always predicts 0.5."""
    rng = np.random.default_rng(seed)
    network = _init_network(bags.values.shape[1], rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1) if len(labels) else ():
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        grads = compute_gradient(
            network, bags.take(batch_indices), labels[batch_indices]
        )
        learning_rate = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network


def _init_network(feature_count: int, rng: np.random.Generator) -> Network:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return Network(
        encoder=init_weights(feature_count, _ENCODER_DIM),
        encoder_bias=np.zeros(_ENCODER_DIM),
        content=init_weights(_ENCODER_DIM, _ATTENTION_DIM),
        gate=init_weights(_ENCODER_DIM, _ATTENTION_DIM),
        attention=init_weights(_ATTENTION_DIM),
        output=np.zeros(_ENCODER_DIM),
        output_bias=np.zeros(1),
    )
