"""A linear-chain conditional random field over words, for many sequences at once in NumPy.

Each word has a few features, each feature a weight per label, and each pair of labels a
weight for following each other. Sequences are rows of padded arrays; ``real`` tells words
from padding, which only ever stands at the end.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

#: Rows of the weight table; feature names are hashed into it. Row 0 stays without weight.
ROWS = 1 << 17


def feature(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "surrogatepass")) % (ROWS - 1) + 1


def padded(sequences: list[list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Feature lists of words as an array (sequence, word, feature), and which words are real."""
    length, most = max(map(len, sequences)), max(len(f) for s in sequences for f in s)
    out = np.zeros((len(sequences), length, most), np.int64)
    real = np.zeros((len(sequences), length), bool)
    for i, s in enumerate(sequences):
        real[i, : len(s)] = True
        for j, f in enumerate(s):
            out[i, j, : len(f)] = f
    return out, real


@dataclass
class Field:
    """``weight`` by feature and label, ``move`` from one label to the next, ``begin`` of the first."""

    labels: list[str]
    weight: np.ndarray
    move: np.ndarray
    begin: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return self.weight[features].sum(-2)

    def chances(self, scores: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: the probability of each label for each word, and the expected
        number of times that each label follows each."""
        steps = scores.shape[1]
        x = np.exp(scores - scores.max(-1, keepdims=True))
        move = np.exp(self.move)
        ahead, behind = np.empty_like(x), np.ones_like(x)
        ahead[:, 0] = x[:, 0] * np.exp(self.begin)
        ahead[:, 0] /= ahead[:, 0].sum(-1, keepdims=True)
        for t in range(1, steps):
            now = (ahead[:, t - 1] @ move) * x[:, t]
            ahead[:, t] = np.where(real[:, t, None], now / now.sum(-1, keepdims=True), ahead[:, t - 1])
        follows = np.zeros_like(move)
        for t in range(steps - 1, 0, -1):
            here = x[:, t] * behind[:, t]
            before = here @ move.T
            both = ahead[:, t - 1, :, None] * move * here[:, None, :]
            follows += (both / both.sum((1, 2), keepdims=True))[real[:, t]].sum(0)
            behind[:, t - 1] = np.where(real[:, t, None], before / before.sum(-1, keepdims=True), behind[:, t])
        chance = ahead * behind
        return chance / chance.sum(-1, keepdims=True), follows

    def best(self, scores: np.ndarray, real: np.ndarray) -> np.ndarray:
        """Viterbi: the most likely labels of each sequence."""
        steps = scores.shape[1]
        total = scores[:, 0] + self.begin
        came = np.zeros(scores.shape, np.int64)
        came[:] = np.arange(scores.shape[2])
        for t in range(1, steps):
            ways = total[:, :, None] + self.move
            came[:, t] = np.where(real[:, t, None], ways.argmax(1), came[:, t])
            total = np.where(real[:, t, None], ways.max(1) + scores[:, t], total)
        out = np.empty(real.shape, np.int64)
        out[:, -1] = total.argmax(-1)
        for t in range(steps - 1, 0, -1):
            out[:, t - 1] = np.take_along_axis(came[:, t], out[:, t, None], 1)[:, 0]
        return out


def train(labels: list[str], sequences: list[list[list[int]]], answers: list[list[int]], rounds: int = 12, batch: int = 64, step: float = 0.3, keep: float = 1e-4, seed: int = 1) -> Field:
    """Fit a field by stochastic gradient on the likelihood of ``answers`` (label numbers)."""
    random, n = np.random.default_rng(seed), len(labels)
    field = Field(labels, np.zeros((ROWS, n), np.float32), np.zeros((n, n), np.float32), np.zeros(n, np.float32))
    seen = [np.full_like(part, 1e-3) for part in (field.weight, field.move, field.begin)]
    for _ in range(rounds):
        order = random.permutation(len(sequences))
        for picked in (order[i : i + batch] for i in range(0, len(order), batch)):
            features, real = padded([sequences[i] for i in picked])
            truth = np.zeros((*real.shape, n), np.float32)
            follow = np.zeros_like(field.move)
            for row, i in enumerate(picked):
                truth[row, np.arange(len(answers[i])), answers[i]] = 1
                np.add.at(follow, (answers[i][:-1], answers[i][1:]), 1)
            chance, expected = field.chances(field.scores(features), real)
            wrong = (truth - chance) * real[..., None]
            rows, where = np.unique(features, return_inverse=True)
            change = np.zeros((len(rows), n), np.float32)
            np.add.at(change, where.reshape(features.shape), wrong[:, :, None, :])
            change -= keep * field.weight[rows]
            seen[0][rows] += change**2
            field.weight[rows] += step * change / np.sqrt(seen[0][rows])
            for part, total, by in ((field.move, seen[1], follow - expected), (field.begin, seen[2], wrong[:, 0].sum(0))):
                by = by - keep * part
                total += by**2
                part += step * by / np.sqrt(total)
            field.weight[0] = 0
    return field
