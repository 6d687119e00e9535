"""A linear-chain conditional random field in numpy: fitted on a small table, decoded by Viterbi in batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Model:
    """Weights by feature and label, and by label and next label; feature 0 is any unknown one."""

    labels: list[str]
    features: dict[str, int]
    weights: np.ndarray
    follows: np.ndarray

    def ids(self, features: list[list[str]]) -> np.ndarray:
        """Feature numbers of each token; every token has equally many features."""
        return np.array([[self.features.get(f, 0) for f in token] for token in features], dtype=np.int64)


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as one array with zeros behind the shorter ones, and their lengths."""
    lengths = np.array([len(s) for s in sequences])
    out = np.zeros((len(sequences), int(lengths.max()), *sequences[0].shape[1:]), dtype=np.int64)
    for i, s in enumerate(sequences):
        out[i, : len(s)] = s
    return out, lengths


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def fit(sentences: list[tuple[list[list[str]], list[str]]], labels: list[str], rounds: int = 200, penalty: float = 0.02) -> Model:
    """Fit on (features of each token, label of each token) by gradient steps on the penalised likelihood."""
    names = sorted({f for tokens, _ in sentences for token in tokens for f in token})
    model = Model(labels, {f: i + 1 for i, f in enumerate(names)}, np.zeros((len(names) + 1, len(labels))), np.zeros((len(labels), len(labels))))
    x, lengths = padded([model.ids(tokens) for tokens, _ in sentences])
    y, _ = padded([np.array([labels.index(t) for t in tags]) for _, tags in sentences])
    inside = np.arange(x.shape[1]) < lengths[:, None]
    truth = np.eye(len(labels))[y] * inside[..., None]
    pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (model.weights, model.follows)]
    for step in range(1, rounds + 1):
        emit = model.weights[x].sum(axis=2)
        # Forward and backward sums; padding repeats the last inner value and counts for nothing.
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, x.shape[1]):
            went_on = log_sum(ahead[:, t - 1, :, None] + model.follows, 1) + emit[:, t]
            ahead[:, t] = np.where(inside[:, t, None], went_on, ahead[:, t - 1])
        for t in range(x.shape[1] - 2, -1, -1):
            went_on = log_sum(model.follows + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(inside[:, t + 1, None], went_on, 0)
        total = log_sum(ahead[:, -1], 1)
        chance = np.exp(ahead + behind - total[:, None, None]) * inside[..., None]
        both = np.exp(ahead[:, :-1, :, None] + model.follows + (emit + behind)[:, 1:, None, :] - total[:, None, None, None])
        slope = np.zeros_like(model.weights)
        np.add.at(slope, x, (truth - chance)[:, :, None, :])
        slope[0] = 0
        slopes = [slope, pairs - (both * inside[:, 1:, None, None]).sum(axis=(0, 1))]
        for w, g, m in zip((model.weights, model.follows), slopes, moments, strict=True):
            g = g / len(sentences) - penalty / len(sentences) * w
            m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g * g
            w += 0.1 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
    return model


def decode(model: Model, sequences: list[np.ndarray], cells: int = 200_000) -> list[np.ndarray]:
    """The likeliest labels (as numbers) of each sequence of feature numbers, found for many sequences at a time."""
    order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
    out: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * len(sequences)
    while order:
        longest = max(1, len(sequences[order[-1]]))
        batch, order = order[-max(1, cells // longest):], order[: -max(1, cells // longest)]
        if not len(sequences[batch[-1]]):
            break
        x, lengths = padded([sequences[i].reshape(len(sequences[i]), -1) for i in batch if len(sequences[i])])
        batch = [i for i in batch if len(sequences[i])]
        best, back = model.weights[x[:, 0]].sum(axis=1), np.zeros((*x.shape[:2], len(model.labels)), dtype=np.int8)
        for t in range(1, x.shape[1]):
            sums = best[:, :, None] + model.follows
            live = (t < lengths)[:, None]
            back[:, t] = np.where(live, sums.argmax(axis=1), np.arange(len(model.labels)))
            best = np.where(live, sums.max(axis=1) + model.weights[x[:, t]].sum(axis=1), best)
        path = np.zeros(x.shape[:2], dtype=np.int64)
        path[:, -1] = best.argmax(axis=1)
        rows = np.arange(len(batch))
        for t in range(x.shape[1] - 1, 0, -1):
            path[:, t - 1] = back[rows, t, path[:, t]]
        for i, p, n in zip(batch, path, lengths.tolist(), strict=True):
            out[i] = p[:n]
    return out
