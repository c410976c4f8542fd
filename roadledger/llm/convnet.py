"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. A chunk's bytes are embedded, convolved and max-pooled,
and a hidden layer maps the result to a logit. The text's logit is the mean of its chunk logits,
weighted by the bytes each chunk contributes. A text shorter than one chunk provides little
evidence, so its logit is scaled down proportionally.

Global max pooling cannot tell whether a window occurred once or many times. Each chunk is therefore
pooled over short spans first, and the hidden layer also gets a *repetition score*: the number of
filters with equal maxima in adjacent spans. This detects any repeated content, including words that
are absent from the training data.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from roadledger.llm.ragged import lengths_to_bounds, flatten_bytes, concat_ranges

EMBEDDING_SIZE = 6
FILTER_BYTES = 6
NUM_FILTERS = 32
HIDDEN_UNITS = 24
# Distance between chunk starts. Chunks overlap enough that every window fits entirely in one.
STRIDE = 192
CHUNK_BYTES = STRIDE + FILTER_BYTES - 1
# This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF
# Small enough for a batch's activations to fit in the CPU cache.
CHUNKS_PER_BATCH = 16
# A span fits a repeated word but not a whole line, since high-quality texts also repeat lines.
SPAN_BYTES = 32
SPAN_STARTS = np.arange(0, STRIDE, SPAN_BYTES)
# Gives the single repetition feature about the same range as all the pooled features combined.
REPETITION_SCALE = 0.5
# Upper bound on the rounding error between activations of identical windows.
ROUNDING_TOLERANCE = 1e-5

TEXTS_PER_STEP = 48
CHUNKS_PER_TEXT = 2
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.05


class Chunks:
    """Overlapping byte chunks for a batch of texts. An empty text gets one all-padding chunk."""

    def __init__(self, texts: pa.Array) -> None:
        data, text_bounds = flatten_bytes(texts)
        self.counts = np.maximum(-(-np.diff(text_bounds) // STRIDE), 1)
        self.bounds = lengths_to_bounds(self.counts)
        starts = np.repeat(text_bounds[:-1], self.counts) + STRIDE * concat_ranges(
            0, self.counts
        )
        remaining = np.repeat(text_bounds[1:], self.counts) - starts
        padded = np.append(data, np.full(CHUNK_BYTES, PADDING_BYTE, np.uint8))
        self.data = sliding_window_view(padded, CHUNK_BYTES)[starts]
        self.data[np.arange(CHUNK_BYTES) >= remaining[:, None]] = PADDING_BYTE
        self.fills = (np.clip(remaining, 1, STRIDE) / STRIDE).astype(np.float32)


class Network(NamedTuple):
    """The model weights, with the forward and backward passes."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks = Chunks(texts)
        batches = np.split(
            chunks.data, range(CHUNKS_PER_BATCH, len(chunks.data), CHUNKS_PER_BATCH)
        )
        pooled = np.concatenate(
            [_max_pool(self._responses(batch)[1]) for batch in batches]
        )
        features = _build_features(pooled, chunks.fills).astype(np.float64)
        logits = np.maximum(features @ self.hidden, 0) @ self.output
        fill_ratios = chunks.fills.astype(np.float64)
        starts = chunks.bounds[:-1]
        mean = np.add.reduceat(logits * fill_ratios, starts) / np.add.reduceat(
            fill_ratios, starts
        ).clip(min=1)
        return _sigmoid(mean + self.bias)

    def gradients(
        self, data: np.ndarray, fill_ratios: np.ndarray, labels: np.ndarray
    ) -> Network:
        """Compute the gradients of the mean log loss.

        ``fill_ratios`` has one row per text, and ``data`` holds the corresponding chunks.
        """
        windows, activations = self._responses(data)
        chunk_idx = np.arange(len(data))[:, None]
        max_idx = activations.argmax(axis=2)
        features = _build_features(_max_pool(activations), fill_ratios.ravel())
        hidden_out = np.maximum(features @ self.hidden, 0)
        chunk_weights = fill_ratios / fill_ratios.sum(axis=1, keepdims=True).clip(min=1)
        logits = (
            (hidden_out @ self.output).reshape(chunk_weights.shape) * chunk_weights
        ).sum(axis=1) + self.bias

        d_logits = (_sigmoid(logits) - labels) / len(labels)
        d_chunk_logits = (d_logits[:, None] * chunk_weights).ravel()
        d_hidden = np.outer(d_chunk_logits, self.output) * (hidden_out > 0)
        d_pooled = (d_hidden @ self.hidden.T)[:, :NUM_FILTERS, None]
        byte_ids = data[
            chunk_idx[:, :, None], max_idx[:, :, None] + np.arange(FILTER_BYTES)
        ].ravel()
        d_windows = (d_pooled * self.filters).reshape(
            len(data), NUM_FILTERS, -1, FILTER_BYTES
        )
        d_embedding = [
            np.bincount(byte_ids, grad.ravel(), 256)
            for grad in np.moveaxis(d_windows, 2, 0)
        ]
        return Network(
            embedding=np.stack(d_embedding),
            filters=(d_pooled * windows[chunk_idx, :, max_idx]).sum(axis=0),
            hidden=features.T @ d_hidden,
            output=hidden_out.T @ d_chunk_logits,
            bias=d_logits.sum(keepdims=True),
        )

    def _responses(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and filter activations for each chunk and position."""
        embedded = self.embedding.take(data, axis=1).swapaxes(0, 1)
        windows = sliding_window_view(embedded, STRIDE, axis=2).reshape(
            len(data), -1, STRIDE
        )
        return windows, self.filters @ windows


def train(texts: pa.Array, labels: np.ndarray, steps: int, seed: int = 0) -> Network:
    """Train a network with Adam, sampling random chunks from a mini-batch of texts at each step.

    Sampling is class-balanced so that the minority class is also learned. If either class has no
    examples, the network predicts the smoothed positive rate for every text.
    """
    rng = np.random.default_rng(seed)
    network = _init_network(rng)
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    if not n_pos or not n_neg:
        return network._replace(bias=np.log([(n_pos + 1) / (n_neg + 1)]))
    chunks = Chunks(texts)
    sample_probs = (labels / n_pos + (1 - labels) / n_neg) / 2
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.choice(len(labels), TEXTS_PER_STEP, p=sample_probs)
        offsets = rng.integers(
            chunks.counts[batch, None], size=(len(batch), CHUNKS_PER_TEXT)
        )
        chunk_idx = chunks.bounds[batch, None] + offsets
        grads = network.gradients(
            chunks.data[chunk_idx.ravel()], chunks.fills[chunk_idx], labels[batch]
        )
        lr = LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for weights, grad, exp_avg, exp_avg_sq in zip(
            network, grads, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
            weights -= lr * (update + WEIGHT_DECAY * weights)
    # Quantize so that the convolution is exact in float32, and so reproducible across machines.
    return network._replace(
        embedding=np.round(network.embedding * 128) / 128,
        filters=np.round(network.filters * 256) / 256,
    )


def _init_network(rng: np.random.Generator) -> Network:
    def sample_normal(std: float, *shape: int) -> np.ndarray:
        return rng.normal(0, std, shape).astype(np.float32)

    fan_in = EMBEDDING_SIZE * FILTER_BYTES
    return Network(
        embedding=sample_normal(0.3, EMBEDDING_SIZE, 256),
        filters=sample_normal(fan_in**-0.5, NUM_FILTERS, fan_in),
        hidden=sample_normal(NUM_FILTERS**-0.5, NUM_FILTERS + 3, HIDDEN_UNITS),
        output=np.zeros(HIDDEN_UNITS, np.float32),
        bias=np.zeros(1, np.float32),
    )


def _max_pool(activations: np.ndarray) -> np.ndarray:
    """Return the maximum activation in each span, per chunk and filter."""
    return np.maximum.reduceat(activations, SPAN_STARTS, axis=2)


def _build_features(pooled: np.ndarray, fill_ratios: np.ndarray) -> np.ndarray:
    """Build the hidden layer's input, with fill ratios because short chunks have lower maxima."""
    n_equal = (np.abs(np.diff(pooled, axis=2)) < ROUNDING_TOLERANCE).sum(
        axis=1, dtype=np.float32
    )
    # Padding would count as repetition, so only compare spans that are filled with text.
    span_mask = (fill_ratios[:, None] * STRIDE >= SPAN_STARTS[1:] + SPAN_BYTES).astype(
        np.float32
    )
    repetition = (
        (n_equal * span_mask).sum(axis=1)
        / span_mask.sum(axis=1).clip(min=1)
        * REPETITION_SCALE
    )
    return np.column_stack(
        [pooled.max(axis=2), repetition, fill_ratios, np.ones_like(fill_ratios)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
