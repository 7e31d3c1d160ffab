"""Gated-attention multiple-instance learning (Ilse, Tomczak and Welling, ICML 2018).

Each passage is encoded as h = tanh(xW + b) and weighted by the softmax, over its document, of
w . (tanh(hV) * sigmoid(hU)). A logistic unit scores the weighted sum. Only documents have labels;
the attention weights learn which passages are predictive without passage-level supervision.
"""

from typing import NamedTuple

import numpy as np

from clickodds.llm.blocks import owners
from clickodds.llm.passages import FEATURE_COUNT, Bags

HIDDEN_UNITS = 24
ATTENTION_UNITS = 12

TRAINING_STEPS = 1500
BATCH_SIZE = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4


class Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


class AttentionModel(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def forward(self, bags: Bags) -> Activations:
        starts = bags.offsets[:-1]
        doc_indices = owners(bags.offsets)
        encoded = np.tanh(bags.features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.attention
        weights = np.exp(logits - np.maximum.reduceat(logits, starts)[doc_indices])
        weights /= np.add.reduceat(weights, starts)[doc_indices]
        pooled = np.add.reduceat(weights[:, None] * encoded, starts)
        score = _sigmoid(pooled @ self.output + self.output_bias)
        return Activations(encoded, content, gate, weights, pooled, score)

    def gradient(self, bags: Bags, labels: np.ndarray) -> "AttentionModel":
        """Return the gradient of the mean log loss for each parameter, as an `AttentionModel`."""
        encoded, content, gate, weights, pooled, score = self.forward(bags)
        doc_indices = owners(bags.offsets)
        d_logit = (score - labels) / len(labels)
        d_pooled = np.outer(d_logit[doc_indices], self.output)
        d_attention = weights * ((encoded - pooled[doc_indices]) * d_pooled).sum(axis=1)
        d_product = np.outer(d_attention, self.attention)
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded = (
            weights[:, None] * d_pooled
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_input = d_encoded * (1 - encoded**2)
        return AttentionModel(
            encoder=bags.features.T @ d_input,
            encoder_bias=d_input.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            attention=d_attention @ (content * gate),
            output=d_logit @ pooled,
            output_bias=d_logit.sum(keepdims=True),
        )


def fit(
    bags: Bags, labels: np.ndarray, steps: int = TRAINING_STEPS, seed: int = 0
) -> AttentionModel:
    """Train with Adam. If either class is missing, the model predicts the smoothed positive rate."""
    rng = np.random.default_rng(seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    num_positives = int(labels.sum())
    model = AttentionModel(
        encoder=init_weights(FEATURE_COUNT, HIDDEN_UNITS),
        encoder_bias=np.zeros(HIDDEN_UNITS),
        content=init_weights(HIDDEN_UNITS, ATTENTION_UNITS),
        gate=init_weights(HIDDEN_UNITS, ATTENTION_UNITS),
        attention=np.zeros(ATTENTION_UNITS),
        output=np.zeros(HIDDEN_UNITS),
        output_bias=np.log([(num_positives + 1) / (len(labels) - num_positives + 1)]),
    )
    if num_positives in (0, len(labels)):
        return model

    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        grads = model.gradient(bags.take(batch_indices), labels[batch_indices])
        step_size = (
            LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            model, grads, first_moments, second_moments, strict=True
        ):
            grad += WEIGHT_DECAY * param
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
