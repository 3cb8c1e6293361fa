"""Character tagger: a bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class CharTagger:
    """Tags for windows of character classes; all windows have one length.

    ``x`` is always (places, windows): classes of characters, or tags.
    """

    def __init__(self, n_classes: int, n_tags: int, units: int = 24, seed: int = 5):
        random, self.units = np.random.Generator(np.random.PCG64(seed)), units

        def weights(*shape: int) -> np.ndarray:
            return random.normal(0, 1 / np.sqrt(units), shape).astype(np.float32)

        self.p = {"out_bias": np.zeros(n_tags, np.float32), "change": np.zeros((n_tags, n_tags), np.float32)}
        for way in ("ahead", "back"):
            self.p[f"{way}_in"] = weights(n_classes, 4 * units)
            self.p[f"{way}_in"][:, units : 2 * units] += 1  # remember at first
            self.p[f"{way}_state"] = weights(units, 4 * units)
            self.p[f"{way}_out"] = weights(units, n_tags)

    def _read(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states of one direction, and what its gradient needs."""
        n, m = self.units, self.p[f"{way}_state"]
        cell = state = np.zeros((x.shape[1], n), np.float32)
        states, kept = np.empty((*x.shape, n), np.float32), []
        for k in range(len(x)) if way == "ahead" else reversed(range(len(x))):
            gates = self.p[f"{way}_in"][x[k]] + state @ m
            opened, new = _sigmoid(gates[:, : 3 * n]), np.tanh(gates[:, 3 * n :])
            before, last = cell, state
            cell = opened[:, n : 2 * n] * before + opened[:, :n] * new
            bent = np.tanh(cell)
            states[k] = state = opened[:, 2 * n :] * bent
            kept.append((k, opened, new, before, last, bent))
        return states, kept

    def emissions(self, x: np.ndarray) -> np.ndarray:
        return sum(self._read(x, way)[0] @ self.p[f"{way}_out"] for way in ("ahead", "back")) + self.p["out_bias"]

    def tag(self, x: np.ndarray) -> np.ndarray:
        """The best sequence of tags of each window."""
        scores, change = self.emissions(x), self.p["change"]
        best, came = scores[0], np.empty(scores.shape, np.int8)
        for k in range(1, len(x)):
            step = best[:, :, None] + change
            came[k] = step.argmax(axis=1)
            best = step.max(axis=1) + scores[k]
        tags, every = np.empty(x.shape, np.int8), np.arange(x.shape[1])
        tags[-1] = best.argmax(axis=1)
        for k in range(len(x) - 1, 0, -1):
            tags[k - 1] = came[k][every, tags[k]]
        return tags

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of the tags ``y``."""
        ways = {way: self._read(x, way) for way in ("ahead", "back")}
        scores = sum(states @ self.p[f"{way}_out"] for way, (states, _) in ways.items()) + self.p["out_bias"]
        change, (length, n, tags) = self.p["change"], scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for k in range(1, length):
            ahead[k] = _log_sum(ahead[k - 1][:, :, None] + change, 1) + scores[k]
        for k in range(length - 2, -1, -1):
            behind[k] = _log_sum(change + (scores[k + 1] + behind[k + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        wrong = np.exp(ahead + behind - total[None, :, None])
        both = ahead[:-1, :, :, None] + change + (scores[1:] + behind[1:])[:, :, None, :] - total[None, :, None, None]
        moves = np.exp(both).sum(axis=(0, 1))
        np.subtract.at(moves, (y[:-1].ravel(), y[1:].ravel()), 1)
        wrong[np.arange(length)[:, None], np.arange(n)[None, :], y] -= 1
        wrong /= n
        out = {"change": moves / n, "out_bias": wrong.sum(axis=(0, 1))}
        for way, (states, kept) in ways.items():
            out |= self._unroll(x, way, states, kept, wrong)
        return out

    def _unroll(self, x: np.ndarray, way: str, states: np.ndarray, kept: list, wrong: np.ndarray) -> dict[str, np.ndarray]:
        u, m = self.units, self.p[f"{way}_state"]
        into, inner = np.zeros_like(self.p[f"{way}_in"]), np.zeros_like(m)
        outer = np.einsum("tnu,tnk->uk", states, wrong)
        from_state = from_cell = np.zeros((x.shape[1], u), np.float32)
        for k, opened, new, before, last, bent in reversed(kept):
            hidden = wrong[k] @ self.p[f"{way}_out"].T + from_state
            cell = from_cell + hidden * opened[:, 2 * u :] * (1 - bent**2)
            gates = np.concatenate([cell * new, cell * before, hidden * bent], axis=1) * opened * (1 - opened)
            gates = np.concatenate([gates, cell * opened[:, :u] * (1 - new**2)], axis=1)
            np.add.at(into, x[k], gates)
            inner += last.T @ gates
            from_state, from_cell = gates @ m.T, cell * opened[:, u : 2 * u]
        return {f"{way}_in": into, f"{way}_state": inner, f"{way}_out": outer}

    def train(self, x: np.ndarray, y: np.ndarray, epochs: int, batch: int = 64, rate: float = 0.01) -> None:
        """Fit to tagged windows with Adam, in a fixed random order."""
        random, step = np.random.Generator(np.random.PCG64(11)), 0
        slope = {name: np.zeros_like(value) for name, value in self.p.items()}
        square = {name: np.zeros_like(value) for name, value in self.p.items()}
        steps = epochs * -(-x.shape[1] // batch)
        for _ in range(epochs):
            order = random.permutation(x.shape[1])
            for first in range(0, len(order), batch):
                own, step = order[first : first + batch], step + 1
                for name, value in self.gradients(x[:, own], y[:, own]).items():
                    value = np.clip(value, -5, 5)
                    slope[name] = 0.9 * slope[name] + 0.1 * value
                    square[name] = 0.99 * square[name] + 0.01 * value**2
                    way = slope[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)
                    self.p[name] -= (rate * (1 - step / (steps + 1)) * way).astype(np.float32)
