"""Hashed n-gram counts and small logistic models, fitted on a bounded sample in numpy."""

from __future__ import annotations

import numpy as np

from shelfwise.llm.texts import sigmoid


def gram_shares(data: np.ndarray, bounds: np.ndarray, n: int, width: int) -> np.ndarray:
    """One row per text: square roots of the shares of its byte n-grams, hashed into ``width`` columns.

    Rows have length 1; a text shorter than ``n`` bytes has a row of zeros.
    """
    grams = np.zeros(max(0, len(data) - n + 1), np.uint32)
    for k in range(n):
        grams = grams * np.uint32(0x01000193) + data[k : len(data) - n + 1 + k]
    grams = ((grams * np.uint32(0x9E3779B1)) >> np.uint32(16)) % np.uint32(width)
    out = np.zeros((len(bounds) - 1, width), np.float32)
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), (bounds[1:] - n + 1).tolist(), strict=True)):
        if b > a:
            out[i] = np.bincount(grams[a:b], minlength=width)
            out[i] /= b - a
    return np.sqrt(out)


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 300, decay: float = 1e-5) -> np.ndarray:
    """Weights (last row: intercept) of one logistic model per column of ``y``, by accelerated gradient descent.

    ``x`` has rows of length 1 at most, which bounds the curvature and so gives the step size.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)]).astype(np.float32)
    y = y.astype(np.float32)
    w = np.zeros((x.shape[1], y.shape[1]), np.float32)
    ahead, t = w, 1.0
    for _ in range(rounds):
        slope = x.T @ (sigmoid(x @ ahead) - y) / max(1, len(x)) + decay * ahead
        new, later = ahead - 2.0 * slope, (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t = new + np.float32((t - 1) / later) * (new - w), new, later
    return w


def margins(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]
