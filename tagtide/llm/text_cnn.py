"""A NumPy convolutional text classifier based on Kim (2014), using hashed word embeddings.

A word vector is the sum of the embeddings of the word's hash and its prefix hashes, so inflected
forms share parameters. Filters of several widths are convolved over the vectors, max-pooled over
the entire text, and fed into a logistic output unit.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tagtide.llm.words import WordHasher

BLOCK_WORDS = 8192
MIN_STEPS = 1000
# Probability of label 1 for a text with no predictive words, e.g. after dropout removes them.
# Without this allowance, the network would learn to attribute the label to the surrounding words.
UNEXPLAINED = 0.1
UNKNOWN = -1
EVIDENCE_Z_SCORE = 3.0


@dataclass(frozen=True)
class CnnSettings:
    """Network architecture and training hyperparameters. Each step trains on one text."""

    prefixes: tuple[int, ...] = (3, 5, 7)
    dimensions: int = 12
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 6
    epochs: int = 10
    max_steps: int = 8000
    learning_rate: float = 0.01
    embedding_rate: float = 0.2
    word_dropout: float = 0.25
    seed: int = 0


def hash_word_buckets(
    hasher: WordHasher, text: str, settings: CnnSettings
) -> np.ndarray:
    """Return the 32-bit hash buckets of a text, with one row per word."""
    return hasher.hashes(text, settings.prefixes).astype(np.int32)


@dataclass
class TextCnn:
    """Model weights. Only buckets seen in training have an embedding; all others map to the
    last row, which is zero. This allows a hash space large enough to make collisions rare.
    """

    buckets: pd.Index
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, buckets: np.ndarray) -> float:
        """Return the probability of label 1 for a full text encoded by ``hash_word_buckets``."""
        return self._output(self._pool(self._rows(buckets))[0])

    def _rows(self, buckets: np.ndarray) -> np.ndarray:
        """Return each word's embedding row indices, right-padded to fit the widest filter."""
        indices = np.full(
            (len(buckets) + self.filters.shape[1], buckets.shape[1]), UNKNOWN, np.int32
        )
        indices[: len(buckets)] = self.buckets.get_indexer(buckets.ravel()).reshape(
            buckets.shape
        )
        return indices

    def _pool(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation and the start position of its window."""
        filter_count, width, _ = self.filters.shape
        running_max = np.full(filter_count, -np.inf, np.float32)
        positions = np.zeros(filter_count, int)
        for block_start in range(0, len(indices) - width + 1, BLOCK_WORDS):
            block = indices[block_start : block_start + BLOCK_WORDS + width - 1]
            vectors = self.embeddings.take(block.T, axis=0).sum(axis=0).T
            window_count = len(block) - width + 1
            activations = sum(
                self.filters[:, offset] @ vectors[:, offset : offset + window_count]
                for offset in range(width)
            )
            block_argmax = activations.argmax(axis=1)
            block_max = activations[np.arange(filter_count), block_argmax]
            positions = np.where(
                block_max > running_max, block_start + block_argmax, positions
            )
            running_max = np.maximum(running_max, block_max)
        return np.maximum(running_max + self.filter_bias, 0), positions

    def _output(self, pooled: np.ndarray) -> float:
        return 0.5 + 0.5 * float(
            np.tanh((float(pooled @ self.weights) + self.bias) / 2)
        )

    def learn(
        self, buckets: np.ndarray, label: int, rate: float, embedding_rate: float
    ) -> None:
        """Take one SGD step on the log loss. Only windows selected by max pooling get gradients."""
        indices = self._rows(buckets)
        pooled, positions = self._pool(indices)
        prob = self._output(pooled)
        error = prob - label * prob / (prob + (1 - prob) * UNEXPLAINED)
        activation_grad = error * self.weights * (pooled > 0)
        windows = indices[positions[:, None] + np.arange(self.filters.shape[1])]
        vectors = self.embeddings[windows].sum(axis=2)
        vector_grad = activation_grad[:, None, None] * self.filters

        np.subtract.at(
            self.embeddings, windows, embedding_rate * vector_grad[:, :, None]
        )
        self.embeddings[UNKNOWN] = 0
        # Narrow filters are zero-padded, so mask the update to keep the padding at zero.
        self.filters -= (
            rate * activation_grad[:, None, None] * vectors * (self.filters != 0)
        )
        self.filter_bias -= rate * activation_grad
        self.weights -= rate * error * pooled
        self.bias -= rate * error


def _compute_bucket_evidence(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> pd.Series:
    """Score how strongly each bucket seen in at least two texts predicts label 1, from 0 to 1.

    The score measures how far the Wilson lower confidence bound on the positive rate of the
    bucket's texts exceeds the base rate for an arbitrary word.
    """
    buckets_per_text = [np.unique(text) for text in texts]
    buckets, doc_counts = np.unique(
        np.concatenate(buckets_per_text), return_counts=True
    )
    positive_buckets = np.concatenate(
        [buckets_per_text[n] for n in np.flatnonzero(labels)]
    )
    positive_counts = np.bincount(
        np.searchsorted(buckets, positive_buckets), minlength=len(buckets)
    )
    z = EVIDENCE_Z_SCORE
    base_rate = positive_counts.sum() / (doc_counts.sum() + 1)
    margin = z * np.sqrt(
        positive_counts * (1 - positive_counts / doc_counts) + z**2 / 4
    )
    lower_bound = (positive_counts + z**2 / 2 - margin) / (doc_counts + z**2)
    return pd.Series(np.maximum(lower_bound - base_rate, 0) / (1 - base_rate), buckets)[
        doc_counts > 1
    ]


def _initialize_network(
    evidence: pd.Series, settings: CnnSettings, rng: np.random.Generator
) -> TextCnn:
    """Initialize random weights, seeding each bucket's evidence in a dimension a filter reads.

    Max pooling propagates gradients to only a few words. With purely random initialization those
    words are arbitrary, and the network overfits small training sets.
    """
    widths = np.repeat(settings.widths, settings.filters_per_width)
    dimensions = settings.dimensions
    embeddings = 0.01 * rng.standard_normal((len(evidence) + 1, dimensions), np.float32)
    embeddings[np.arange(len(evidence)), evidence.index % dimensions] = 3 * evidence**2
    embeddings[UNKNOWN] = 0
    filters = rng.normal(0, 0.1, (len(widths), widths.max(), dimensions))
    filters[np.arange(len(widths)), :, np.arange(len(widths)) % dimensions] = 1
    filters[np.arange(widths.max()) >= widths[:, None]] = 0
    return TextCnn(
        buckets=evidence.index,
        embeddings=embeddings,
        filters=filters.astype(np.float32),
        filter_bias=np.zeros(len(widths), np.float32),
        weights=np.full(len(widths), 0.5, np.float32),
        bias=-3.0,
    )


def train(
    texts: Sequence[np.ndarray],
    labels: Sequence[int],
    prior_odds: float,
    settings: CnnSettings,
) -> TextCnn:
    """Train a network with stochastic gradient descent.

    Training alternates between the two classes, then adjusts the bias for ``prior_odds``, the odds
    of label 1 in the corpus. If either class has no examples, the model always predicts the prior.
    """
    labels, rng = np.asarray(labels), np.random.default_rng(settings.seed)
    indices_by_label = [
        rng.permutation(np.flatnonzero(labels == label)) for label in (0, 1)
    ]
    if not all(map(len, indices_by_label)):
        prior_model = _initialize_network(
            pd.Series([], np.empty(0, np.int32), float), settings, rng
        )
        prior_model.bias = math.log(prior_odds)
        return prior_model

    network = _initialize_network(
        _compute_bucket_evidence(texts, labels), settings, rng
    )
    steps = min(max(settings.epochs * len(texts), MIN_STEPS), settings.max_steps)
    for step in range(steps):
        class_step, label = divmod(step, 2)
        text = texts[indices_by_label[label][class_step % len(indices_by_label[label])]]
        decay = 1 - step / steps
        network.learn(
            text[rng.random(len(text)) >= settings.word_dropout],
            label,
            settings.learning_rate * decay,
            settings.embedding_rate * decay,
        )
    network.bias += math.log(prior_odds)
    return network
