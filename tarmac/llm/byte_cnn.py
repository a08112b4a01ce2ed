"""A small convolutional network over bytes that tells good prose from junk.

Each byte has a learned vector. Learned filters look at overlapping chunks that cover the whole document, the strongest
response of each filter anywhere is kept, and these maxima are combined into one probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tarmac.llm.training import labelled_sample

STRIDE = 8
CHUNK = 2 * STRIDE
BLOCK_BYTES = 1 << 18


@dataclass
class ByteCnn:
    """The learned numbers: byte vectors (256, d), filters (CHUNK, d, f), their biases, and the combining layer."""

    vectors: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    combine: np.ndarray
    offset: np.ndarray

    @classmethod
    def start(cls, width: int, n_filters: int, seed: int) -> ByteCnn:
        """Random first values."""
        draw = np.random.default_rng(seed)
        parts = [(256, width), (CHUNK, width, n_filters), (n_filters,), (n_filters,), (1,)]
        scale = [1.0, 1 / np.sqrt(CHUNK * width), 0.0, 0.1, 0.0]
        return cls(*[(draw.normal(size=p) * s).astype(np.float32) for p, s in zip(parts, scale, strict=True)])

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Filter responses at every chunk; chunks start every STRIDE bytes, and `data` is a multiple of that long."""
        blocks = self.vectors[data].reshape(len(data) // STRIDE, -1)
        first, second = (part.reshape(blocks.shape[1], -1) for part in np.split(self.filters, 2))
        return blocks[:-1] @ first + blocks[1:] @ second + self.biases

    def maxima(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The strongest response of each filter, the chunk it comes from, and the padded bytes."""
        data = padded(text)
        best, where = None, None
        for start in range(0, len(data) - STRIDE, BLOCK_BYTES):
            found = self.responses(data[start : start + BLOCK_BYTES + STRIDE])
            at = found.argmax(axis=0)
            top = found[at, np.arange(found.shape[1])]
            at = at + start // STRIDE
            if best is None:
                best, where = top, at
            else:
                best, where = np.where(top > best, top, best), np.where(top > best, at, where)
        return np.maximum(best, 0), where, data

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """The probability of label 1 for each text."""
        pooled = np.array([self.maxima(encoded(text))[0] for text in texts], np.float32).reshape(len(texts), -1)
        return sigmoid(pooled @ self.combine + self.offset)


def encoded(text: str) -> bytes:
    """UTF-8 bytes of a text."""
    return text.encode("utf-8", "surrogatepass")


def padded(text: bytes) -> np.ndarray:
    """The bytes, followed by zeros up to whole chunks; an empty text is one chunk of zeros."""
    return np.frombuffer(text + bytes(-len(text) % STRIDE + (CHUNK if len(text) <= STRIDE else 0)), np.uint8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, safe for large values."""
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(x, np.float64)))


def train(
    texts: Sequence[str],
    labels: np.ndarray,
    weights: np.ndarray,
    width: int = 8,
    n_filters: int = 24,
    epochs: int = 8,
    batch: int = 32,
    rate: float = 0.01,
    seed: int = 0,
) -> ByteCnn:
    """Fits a network by Adam on the weighted log loss. Gradients reach only the chunks that gave the maxima.

    Without any texts, the network scores everything 0.5.
    """
    model = ByteCnn.start(width, n_filters, seed)
    parts = [model.vectors, model.filters, model.biases, model.combine, model.offset]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    data = [encoded(text) for text in texts]
    if not data:
        model.combine[:] = 0
        return model
    draw, step = np.random.default_rng(seed), 0
    for _ in range(epochs):
        for chosen in np.array_split(draw.permutation(len(data)), -(-len(data) // batch)):
            found = [model.maxima(data[i]) for i in chosen]
            pooled = np.array([top for top, _, _ in found])
            chunks = np.array([padded_[STRIDE * at[:, None] + np.arange(CHUNK)] for _, at, padded_ in found])
            error = (sigmoid(pooled @ model.combine + model.offset) - labels[chosen]) * weights[chosen] / len(chosen)
            back = (error[:, None] * model.combine * (pooled > 0)).astype(np.float32)
            by_byte = np.zeros_like(model.vectors)
            np.add.at(by_byte, chunks, back[:, :, None, None] * model.filters.transpose(2, 0, 1))
            gradients = [
                by_byte,
                np.einsum("bf,bfcd->cdf", back, model.vectors[chunks]),
                back.sum(axis=0),
                pooled.T @ error + 1e-4 * model.combine,
                error.sum(keepdims=True),
            ]
            step += 1
            for part, gradient, (mean, square) in zip(parts, gradients, moments, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                part -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-7)
    return model


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 1500, max_bytes: int = 50_000) -> ByteCnn:
    """Fits a network on a bounded sample of labelled documents, on the driver."""
    return train(*labelled_sample(docs, labels, label, per_class, max_bytes))
