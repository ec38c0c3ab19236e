"""A small feed-forward network that predicts a word's class from its left and right context."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reviewlens.llm.kernels import arrays
from reviewlens.llm.kernels.words import (
    WHITESPACE_TOKEN_PATTERN,
    split_words,
    hash_terms,
)

N_CLASSES = 64
# How many of the most frequent words get their own class and their own embedding, respectively.
N_CLASS_WORDS, N_EMBEDDED_WORDS = 32, 4_096

_CONTEXT_OFFSETS = np.array([-2, -1, 1, 2])
_PADDING_ID = N_CLASSES + N_EMBEDDED_WORDS
_EMBEDDING, _HIDDEN = 8, 32
_LAYER_SHAPES = (
    (_PADDING_ID + 1, _EMBEDDING),
    (_HIDDEN, len(_CONTEXT_OFFSETS) * _EMBEDDING),
    (_HIDDEN, 1),
    (N_CLASSES, _HIDDEN),
    (N_CLASSES, 1),
)
_WORDS_PER_STEP, _MIN_STEPS = 2_048, 32
_LEARNING_RATE = 0.1


class ContextWindows(NamedTuple):
    """Network inputs and targets for a batch. ``counts`` is 0 for out-of-vocabulary words."""

    neighbours: np.ndarray
    classes: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


def word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each ``word`` hash with its last byte (``ending``) and its count, per batch."""
    for batch in batches:
        terms, codes, _ = split_words(batch["text"], WHITESPACE_TOKEN_PATTERN)
        columns = {
            "word": hash_terms(terms).view(np.int64),
            "ending": _last_bytes(terms),
        }
        yield pa.record_batch({**columns, "n": np.bincount(codes)})


@dataclass(frozen=True)
class Vocabulary:
    """Common words sorted by hash, plus an ending-to-class lookup for all other words."""

    words: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    ending_classes: np.ndarray

    def windows(self, texts: pa.Array) -> ContextWindows:
        """Build a context window for every word, without crossing text boundaries."""
        terms, codes, offsets = split_words(texts, WHITESPACE_TOKEN_PATTERN)
        hashes = hash_terms(terms).view(np.int64)
        idx = arrays.lookup_sorted(self.words, hashes)
        ranks = np.full(len(idx), N_EMBEDDED_WORDS)
        counts = np.zeros(len(idx), np.int64)
        ranks[idx >= 0], counts[idx >= 0] = (
            self.ranks[idx[idx >= 0]],
            self.counts[idx[idx >= 0]],
        )
        classes = np.where(
            ranks < N_CLASS_WORDS, ranks, self.ending_classes[_last_bytes(terms)]
        )
        input_ids = np.where(ranks < N_EMBEDDED_WORDS, N_CLASSES + ranks, classes)

        radius = _CONTEXT_OFFSETS.max()
        positions = np.arange(len(codes)) + radius * (
            arrays.parent_indices(np.diff(offsets)) + 1
        )
        padded = np.full(len(codes) + radius * len(offsets), _PADDING_ID, np.int32)
        padded[positions] = input_ids[codes]
        neighbours = np.stack(
            [padded[positions + offset] for offset in _CONTEXT_OFFSETS], axis=1
        )
        return ContextWindows(
            neighbours, classes[codes], hashes[codes], counts[codes], offsets
        )


def init_weights(class_priors: np.ndarray, seed: int) -> np.ndarray:
    """Initialise a flat weight vector so the network predicts the class priors for any input."""
    weights = np.zeros(
        sum(rows * columns for rows, columns in _LAYER_SHAPES), np.float32
    )
    embeddings, hidden_weights, _, _, output_bias = _unpack_layers(weights)
    rng = np.random.default_rng(seed)
    embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
    hidden_weights[:] = rng.normal(
        0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
    )
    output_bias[:, 0] = np.log(class_priors)
    return weights


def train_epoch(
    weights: np.ndarray, batches: Iterable[ContextWindows], seed: int
) -> tuple[np.ndarray, int]:
    """Run one AdaGrad epoch, masking each word once. Return the new weights and the word count."""
    weights, grad_sq_sum, n_words = weights.copy(), np.full_like(weights, 1e-4), 0
    rng = np.random.default_rng(seed)
    for windows in batches:
        order = rng.permutation(len(windows.classes))
        minibatch_size = min(_WORDS_PER_STEP, len(order) // _MIN_STEPS + 1)
        for start in range(0, len(order), minibatch_size):
            minibatch = order[start : start + minibatch_size]
            gradient = loss_gradient(
                weights, windows.neighbours[minibatch], windows.classes[minibatch]
            )
            grad_sq_sum += gradient * gradient
            weights -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
        n_words += len(order)
    return weights, n_words


def class_log_probabilities(weights: np.ndarray, windows: ContextWindows) -> np.ndarray:
    """Return the log-probability of each word's class given its context."""
    log_probs = np.empty(len(windows.classes))
    for start in range(0, len(log_probs), _WORDS_PER_STEP):
        minibatch = slice(start, start + _WORDS_PER_STEP)
        _, _, logits = _forward(weights, windows.neighbours[minibatch])
        target_logits = logits[windows.classes[minibatch], np.arange(logits.shape[1])]
        log_probs[minibatch] = target_logits - np.log(
            np.exp(logits, out=logits).sum(axis=0)
        )
    return log_probs


def loss_gradient(
    weights: np.ndarray, neighbours: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return the gradient of the mean cross-entropy loss."""
    embeddings, hidden_weights, _, output_weights, _ = _unpack_layers(weights)
    inputs, hidden, logits = _forward(weights, neighbours)
    grad_logits = np.exp(logits, out=logits)
    grad_logits *= 1 / (len(classes) * grad_logits.sum(axis=0))
    grad_logits[classes, np.arange(len(classes))] -= 1 / len(classes)
    grad_hidden = (output_weights.T @ grad_logits) * (hidden > 0)
    flat_idx = (neighbours[..., None] * _EMBEDDING + np.arange(_EMBEDDING)).ravel()
    layer_grads = (
        np.bincount(
            flat_idx, (grad_hidden.T @ hidden_weights).ravel(), embeddings.size
        ),
        grad_hidden @ inputs,
        grad_hidden.sum(axis=1),
        grad_logits @ hidden.T,
        grad_logits.sum(axis=1),
    )
    return np.concatenate([grad.ravel() for grad in layer_grads], dtype=weights.dtype)


def _forward(weights: np.ndarray, neighbours: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the inputs (one row per word), hidden activations and logits (one column per word)."""
    embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
        _unpack_layers(weights)
    )
    inputs = embeddings.take(neighbours, axis=0).reshape(len(neighbours), -1)
    hidden = np.maximum(hidden_weights @ inputs.T + hidden_bias, 0)
    logits = output_weights @ hidden
    logits += output_bias
    logits -= logits.max(axis=0)
    return inputs, hidden, logits


def _unpack_layers(weights: np.ndarray) -> list[np.ndarray]:
    ends = np.cumsum([rows * columns for rows, columns in _LAYER_SHAPES])
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(weights, ends[:-1]), _LAYER_SHAPES)
    ]


def _last_bytes(terms: pa.Array) -> np.ndarray:
    data, offsets = arrays.flatten_strings(terms)
    return data[offsets[1:] - 1].astype(np.int32)
