"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from math import ceil, log, log2

import numpy as np


class IsolationForest:
    """An ensemble of isolation trees, each fitted on `max_samples` rows drawn from `samples`.

    Each split picks a non-constant feature with probability proportional to `weights`.
    Trees are stored as perfect binary trees in heap layout, so traversal is vectorized over rows.
    Thresholds at and below a leaf are infinite, which routes rows to its leftmost descendant.
    """

    def __init__(
        self,
        samples: np.ndarray,
        weights: np.ndarray,
        n_trees: int,
        max_samples: int,
        seed: int,
    ):
        rng = np.random.default_rng(seed)
        size = min(max_samples, len(samples))
        self._weights = weights
        self._depth = ceil(log2(max(size, 2)))
        self._usual_length = _expected_path_length(max(size, 2))
        self._columns = np.zeros((n_trees, 1 << self._depth), np.int64)
        self._thresholds = np.full(self._columns.shape, np.inf)
        self._lengths = np.zeros(self._columns.shape)
        for tree in range(n_trees):
            self._grow(
                tree, 1, samples[rng.choice(len(samples), size, replace=False)], rng
            )

    def anomaly(self, samples: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]: about 0.5 for an average path, higher if shorter."""
        rows = np.arange(len(samples))
        total_length = np.zeros(len(samples))
        for tree, path_lengths in enumerate(self._lengths):
            nodes = np.ones(len(samples), np.int64)
            for _ in range(self._depth):
                values = samples[rows, self._columns[tree, nodes]]
                nodes = 2 * nodes + (values > self._thresholds[tree, nodes])
            total_length += path_lengths[nodes - len(path_lengths)]
        return 2 ** -(total_length / len(self._lengths) / self._usual_length)

    def _grow(
        self, tree: int, node: int, samples: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        splittable = np.flatnonzero((samples != samples[:1]).any(axis=0))
        if depth == self._depth or not len(splittable):
            leaf = (node << self._depth - depth) - (1 << self._depth)
            self._lengths[tree, leaf] = depth + _expected_path_length(len(samples))
            return
        probabilities = self._weights[splittable] / self._weights[splittable].sum()
        feature = self._columns[tree, node] = rng.choice(splittable, p=probabilities)
        values = samples[:, feature]
        threshold = self._thresholds[tree, node] = rng.uniform(
            values.min(), values.max()
        )
        self._grow(tree, 2 * node, samples[values <= threshold], rng)
        self._grow(tree, 2 * node + 1, samples[values > threshold], rng)


def _expected_path_length(size: int) -> float:
    """Return the expected number of additional splits needed to isolate one of `size` samples."""
    if size <= 2:
        return max(size - 1, 0)
    return 2 * (log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size
