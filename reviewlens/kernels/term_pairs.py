"""Topic modelling based on term co-occurrence in adjacent sentences."""

import numpy as np
import pyarrow as pa

_N_RESTARTS = 8
_PRIOR = 0.01
# A fit has converged once an iteration improves the log-likelihood per pair by less than this.
_TOLERANCE = 1e-6


def factorize(pairs: pa.Table, n_topics: int, seed: int) -> pa.Table:
    """Fit topics for one language and return each term's ``rank`` and topic ``weights``.

    ``pairs`` holds the co-occurrence ``weight`` of terms ``a`` and ``b``, which are assumed to come
    from the same topic. Expectation maximisation runs with random restarts and keeps the best fit.
    """
    ranks, pair_indices = np.unique(
        [pairs["a"].to_numpy(), pairs["b"].to_numpy()], return_inverse=True
    )
    cooccurrence = np.zeros((len(ranks), len(ranks)), np.float32)
    cooccurrence[tuple(pair_indices.reshape(2, -1))] = pairs["weight"].to_numpy()
    cooccurrence += cooccurrence.T
    rng = np.random.default_rng(seed)
    initial_probs = rng.dirichlet([5] * n_topics, (_N_RESTARTS, len(ranks))).astype(
        np.float32
    )
    _, counts = max(
        (_fit(cooccurrence, probs) for probs in initial_probs), key=lambda fit: fit[0]
    )
    weights = (counts / counts.sum(axis=0)).astype(float).tolist()
    language = pa.repeat(pairs["langue"][0], len(ranks))
    return pa.table({"langue": language, "rank": ranks, "weights": weights})


def _fit(
    cooccurrence: np.ndarray, initial_probs: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run EM to convergence; return the log-likelihood per pair and expected term-topic counts."""
    counts = cooccurrence.sum(axis=1, keepdims=True) * initial_probs + _PRIOR
    prev_log_likelihood = -np.inf
    nonzero = np.flatnonzero(cooccurrence)
    while True:
        weights = counts / counts.sum(axis=0)
        expected = weights @ counts.T
        log_likelihood = np.average(
            np.log(expected.take(nonzero), dtype=float),
            weights=cooccurrence.take(nonzero),
        )
        if log_likelihood < prev_log_likelihood + _TOLERANCE:
            return log_likelihood, counts
        counts = counts * (cooccurrence / expected @ weights) + _PRIOR
        prev_log_likelihood = log_likelihood
