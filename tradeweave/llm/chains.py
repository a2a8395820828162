"""Linear-chain conditional random fields in numpy, over batches of padded chains."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

#: Rows of the weight table that feature names are hashed to.
BUCKETS = 1 << 17


def bucket(feature: str) -> int:
    return zlib.crc32(feature.encode()) % BUCKETS


@dataclass
class ChainModel:
    """Weights by feature and label, and scores of neighbouring labels."""

    weights: np.ndarray
    moves: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Label scores from feature buckets along the last axis."""
        return self.weights[features].sum(axis=-2)


def pad(chains: Sequence[np.ndarray], fill: float = 0) -> tuple[np.ndarray, np.ndarray]:
    """Chains of equal item shape as one array, and which places are real."""
    lengths = np.array([len(c) for c in chains])
    out = np.full((len(chains), max(1, lengths.max(initial=0)), *chains[0].shape[1:]), fill, dtype=chains[0].dtype)
    real = np.arange(out.shape[1]) < lengths[:, None]
    out[real] = np.concatenate(chains)
    return out, real


def marginals(emissions: np.ndarray, real: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: label probabilities per place, and summed over moves.

    The second result holds the expected number of each pair of neighbouring labels.
    """
    local = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    step = np.exp(moves - moves.max())
    ahead = np.empty_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    n = local.shape[1]
    for t in range(1, n):
        a = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = a / a.sum(axis=1, keepdims=True)
    back = np.ones_like(local)
    pairs = np.zeros_like(step)
    for t in range(n - 2, -1, -1):
        after = local[:, t + 1] * back[:, t + 1]
        b = after @ step.T
        scale = (ahead[:, t] * b).sum(axis=1, keepdims=True)
        inside = real[:, t + 1, None]
        pairs += step * ((ahead[:, t] / scale * inside).T @ after)
        back[:, t] = np.where(inside, b / b.max(axis=1, keepdims=True), 1)
    both = ahead * back
    return both / both.sum(axis=2, keepdims=True), pairs


def viterbi(emissions: np.ndarray, real: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Best label sequence of each chain; padded places hold label 0."""
    n, length, labels = emissions.shape
    best, came = emissions[:, 0], np.zeros((n, length, labels), dtype=np.int8)
    for t in range(1, length):
        paths = best[:, :, None] + moves
        came[:, t] = np.where(real[:, t, None], paths.argmax(axis=1), np.arange(labels))
        best = np.where(real[:, t, None], paths.max(axis=1) + emissions[:, t], best)
    out = np.zeros((n, length), dtype=np.int8)
    out[:, -1] = best.argmax(axis=1)
    for t in range(length - 1, 0, -1):
        out[:, t - 1] = came[np.arange(n), t, out[:, t]]
    return np.where(real, out, 0)


def train(features: Sequence[np.ndarray], labels: Sequence[np.ndarray], count: int, rounds: int = 60, decay: float = 1e-4, rate: float = 0.3) -> ChainModel:
    """Fit by AdaGrad on the exact gradient of the chains' likelihood.

    ``features`` holds one (tokens, k) array of buckets per chain and ``labels``
    the tokens' labels below ``count``.
    """
    x, real = pad(features)
    y, _ = pad(labels)
    used, x = np.unique(x, return_inverse=True)
    x = x.reshape(*real.shape, -1)
    weights, moves = np.zeros((len(used), count), dtype=np.float32), np.zeros((count, count), dtype=np.float32)
    seen, seen_moves = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    truth = np.eye(count, dtype=np.float32)[y] * real[..., None]
    wanted = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    flat = x[real]
    total = len(features)
    for _ in range(rounds):
        found, pairs = marginals(weights[x].sum(axis=2), real, moves)
        error = (found - truth)[real]
        slope = np.stack([np.bincount(flat.ravel(), np.repeat(error[:, c], flat.shape[1]), len(used)) for c in range(count)], axis=1) / total + decay * weights
        change = (pairs - wanted) / total + decay * moves
        seen += slope**2
        seen_moves += change**2
        weights -= (rate * slope / np.sqrt(seen)).astype(np.float32)
        moves -= (rate * change / np.sqrt(seen_moves)).astype(np.float32)
    table = np.zeros((BUCKETS, count), dtype=np.float32)
    table[used] = weights
    return ChainModel(table, moves)
