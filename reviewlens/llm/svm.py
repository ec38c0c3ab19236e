"""A sentence-level support vector machine, linearized with the Nyström approximation.

The kernel between two sentences is the sum of the string kernel over all pairs of their words.
The landmarks are single-word sentences (Williams and Seeger, 2001). A sentence's margin is
therefore a bias plus one score per word, and each distinct word only needs to be scored once.
"""

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from reviewlens.llm.kernels.arrays import lengths_to_offsets
from reviewlens.llm.kernels.string_kernel import LandmarkIndex

_SENTENCES_PER_BATCH = 1_024
_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class SentenceSVM:
    """A fitted SVM whose margin is ``bias`` plus word similarities weighted by ``coefficients``."""

    landmarks: LandmarkIndex
    coefficients: np.ndarray
    bias: float

    def word_scores(self) -> Callable[[Sequence[str]], np.ndarray]:
        """Return a function, serializable to executors, giving each word's margin contribution."""
        return partial(self.landmarks.scores, coefficients=self.coefficients)


def fit(
    sentences: Sequence[Sequence[str]],
    labels: Sequence[bool],
    landmarks: LandmarkIndex,
    cost: float,
) -> SentenceSVM:
    """Fit an SVM by minimizing the squared norm plus ``cost`` times the squared hinge loss.

    Sentences must be non-empty. If there are no positive labels, every margin is -1.
    """
    if not any(labels):
        return SentenceSVM(landmarks, np.zeros(len(landmarks.words)), -1.0)
    eigvals, eigvecs = np.linalg.eigh(
        np.vstack(list(landmarks.similarities(landmarks.words)))
    )
    whitening = eigvecs[:, eigvals > 1e-6] / np.sqrt(eigvals[eigvals > 1e-6])

    features = np.ones((len(sentences), whitening.shape[1] + 1), np.float32)
    for start in range(0, len(sentences), _SENTENCES_PER_BATCH):
        batch = sentences[start : start + _SENTENCES_PER_BATCH]
        words, word_ids = np.unique(list(itertools.chain(*batch)), return_inverse=True)
        similarities = np.vstack(
            list(landmarks.similarities(words.tolist())), dtype=np.float32
        )
        ids_by_sentence = np.split(
            word_ids, lengths_to_offsets([len(sentence) for sentence in batch])[1:-1]
        )
        sums = np.array([similarities[ids].sum(axis=0) for ids in ids_by_sentence])
        features[start : start + len(batch), :-1] = sums @ whitening

    features *= np.where(labels, 1, -1).astype(np.float32)[:, None]
    weights = _solve_primal(features, cost)
    return SentenceSVM(landmarks, whitening @ weights[:-1], float(weights[-1]))


def _solve_primal(signed_features: np.ndarray, cost: float) -> np.ndarray:
    """Solve the primal by Newton's method (Keerthi and DeCoste, 2005) on features times labels."""

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + cost * np.sum(
            np.maximum(1 - signed_features @ weights, 0) ** 2
        )

    weights = np.zeros(signed_features.shape[1], np.float32)
    for _ in range(_MAX_NEWTON_STEPS):
        support_vectors = signed_features[signed_features @ weights < 1]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights)) / cost
        step = (
            np.linalg.solve(hessian, support_vectors.sum(axis=0)).astype(np.float32)
            - weights
        )
        best_weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=objective
        )
        if objective(best_weights) > objective(weights) * (1 - 1e-4):
            break
        weights = best_weights
    return weights
