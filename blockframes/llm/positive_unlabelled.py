"""Learning a yes-or-no classifier from confirmed positives and unlabelled rows.

The classifier is linear with a logistic loss. Its training risk is the
non-negative estimator of Kiryo, Niu, du Plessis and Sugiyama (2017): with the
share ``prior`` of positives among the unlabelled rows, the risk on negatives
is what the unlabelled rows show minus what their positives account for. That
difference can't be negative in truth, so when it falls below zero on the
sample, the step goes against it instead of fitting it further.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class LinearModel(NamedTuple):
    """Scores ``sigmoid(((x - centre) / scale) @ weights + bias)``."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        z = ((x - self.centre) / self.scale) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def train(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600,
          rate: float = 0.05, decay: float = 1e-4) -> LinearModel:
    """Fit on two feature matrices with the same columns.

    ``prior`` is kept within 0.001 and 0.999. Without positives or without
    unlabelled rows nothing can be learned: every row then scores ``prior``.
    """
    prior = min(max(float(prior), 0.001), 0.999)
    width = positive.shape[1]
    start = float(np.log(prior / (1 - prior)))
    if not len(positive) or not len(unlabelled):
        return LinearModel(np.zeros(width), np.ones(width), np.zeros(width), start)
    centre, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0)
    scale = np.where(scale > 1e-9, scale, 1.0)
    p = ((positive - centre) / scale).astype(np.float32)
    u = ((unlabelled - centre) / scale).astype(np.float32)
    w = np.zeros(width + 1)
    w[-1] = start
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        zp, zu = p @ w[:-1].astype(np.float32) + w[-1], u @ w[:-1].astype(np.float32) + w[-1]
        sp, su = 1 / (1 + np.exp(-np.clip(zp, -40, 40))), 1 / (1 + np.exp(-np.clip(zu, -40, 40)))
        negative = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        on_p, on_u = -prior * sp / len(p), su / len(u)
        if negative >= 0:
            on_p = on_p - prior * (1 - sp) / len(p)
        else:
            on_p, on_u = -on_p, -on_u
        slope = np.r_[on_p.astype(np.float32) @ p + on_u.astype(np.float32) @ u, on_p.sum() + on_u.sum()]
        slope[:-1] += decay * w[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return LinearModel(centre, scale, w[:-1], float(w[-1]))
