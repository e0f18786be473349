"""A character-level bidirectional LSTM with CRF transitions, trained and run in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SYMBOLS = 97  # printable ASCII, any other character, and padding
UNITS = 20


def symbols(text: str) -> np.ndarray:
    """Each character as a number: printable ASCII from 0, any other character as one."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.int64) - 32
    return np.where((codes >= 0) & (codes < 95), codes, 95)


PADDING = 96


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Weights by name; both directions share their layout, ``f`` reads forwards and ``b`` backwards."""

    weights: dict[str, np.ndarray]

    def _read(self, way: str, rows: np.ndarray) -> tuple[np.ndarray, list]:
        """The hidden state after each character, and what training needs to go back."""
        w, states, trace = self.weights, np.empty((*rows.shape, UNITS), np.float32), []
        h = c = np.zeros((len(rows), UNITS), np.float32)
        for t in range(rows.shape[1]) if way == "f" else reversed(range(rows.shape[1])):
            z = w["in_" + way][rows[:, t]] + h @ w["loop_" + way]
            gates, new = _sigmoid(z[:, : 3 * UNITS]), np.tanh(z[:, 3 * UNITS :])
            i, f, o = gates[:, :UNITS], gates[:, UNITS : 2 * UNITS], gates[:, 2 * UNITS :]
            before, last = c, h
            c = f * c + i * new
            squashed = np.tanh(c)
            h = o * squashed
            states[:, t] = h
            trace.append((t, i, f, o, new, before, last, squashed))
        return states, trace

    def emissions(self, rows: np.ndarray) -> np.ndarray:
        """A score for each character and tag."""
        return np.concatenate([self._read(way, rows)[0] for way in "fb"], axis=2) @ self.weights["out"] + self.weights["bias"]

    def decode(self, rows: np.ndarray) -> np.ndarray:
        """The most probable tags of each window."""
        scores, moves = self.emissions(rows), self.weights["moves"]
        best, back = scores[:, 0], []
        for t in range(1, rows.shape[1]):
            through = best[:, :, None] + moves
            back.append(through.argmax(axis=1))
            best = through.max(axis=1) + scores[:, t]
        tags = [best.argmax(axis=1)]
        for choice in reversed(back):
            tags.append(np.take_along_axis(choice, tags[-1][:, None], axis=1)[:, 0])
        return np.stack(tags[::-1], axis=1)

    def gradients(self, rows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean negative log-likelihood of the tags, and its gradient for each weight."""
        w, (n, length) = self.weights, rows.shape
        reads = {way: self._read(way, rows) for way in "fb"}
        hidden = np.concatenate([reads["f"][0], reads["b"][0]], axis=2)
        scores, moves = hidden @ w["out"] + w["bias"], w["moves"]
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, length):
            forward[:, t] = scores[:, t] + _log_sum(forward[:, t - 1, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            backward[:, t] = _log_sum(moves + (scores[:, t + 1] + backward[:, t + 1])[:, None], 2)
        total = _log_sum(forward[:, -1], 1)
        row = np.arange(n)[:, None]
        own = scores[row, np.arange(length), tags].sum(axis=1) + moves[tags[:, :-1], tags[:, 1:]].sum(axis=1)
        wrong = np.exp(forward + backward - total[:, None, None])
        wrong[row, np.arange(length), tags] -= 1
        wrong /= n
        pairs = np.exp(forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None] - total[:, None, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
        found = {"moves": pairs / n, "out": np.einsum("nth,ntk->hk", hidden, wrong), "bias": wrong.sum(axis=(0, 1))}
        down = wrong @ w["out"].T
        for k, way in enumerate("fb"):
            d_in, d_loop = np.zeros_like(w["in_" + way]), np.zeros_like(w["loop_" + way])
            dh = dc = np.zeros((n, UNITS), np.float32)
            for t, i, f, o, new, before, last, squashed in reversed(reads[way][1]):
                dh = dh + down[:, t, k * UNITS : (k + 1) * UNITS]
                dc = dc + dh * o * (1 - squashed**2)
                dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], axis=1)
                np.add.at(d_in, rows[:, t], dz)
                d_loop += last.T @ dz
                dh, dc = dz @ w["loop_" + way].T, dc * f
            found |= {"in_" + way: d_in, "loop_" + way: d_loop}
        return float((total - own).mean()), found


def train(rows: np.ndarray, tags: np.ndarray, kinds: int, epochs: int = 12, rate: float = 0.02, batch: int = 48, seed: int = 3) -> Tagger:
    """Fit a tagger on windows of equal length by Adam."""
    rng = np.random.default_rng(seed)
    shapes = {"out": (2 * UNITS, kinds), "bias": (kinds,), "moves": (kinds, kinds)}
    shapes |= {name + way: shape for way in "fb" for name, shape in (("in_", (SYMBOLS, 4 * UNITS)), ("loop_", (UNITS, 4 * UNITS)))}
    tagger = Tagger({name: (rng.standard_normal(shape) * 0.2).astype(np.float32) for name, shape in shapes.items()})
    mean, spread = ({name: np.zeros(shape, np.float32) for name, shape in shapes.items()} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        for part in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // batch)):
            step += 1
            _, found = tagger.gradients(rows[part], tags[part])
            size = np.sqrt(sum(float((g**2).sum()) for g in found.values()))
            for name, g in found.items():
                g = g * min(1.0, 5 / max(size, 1e-9))
                mean[name] = 0.9 * mean[name] + 0.1 * g
                spread[name] = 0.99 * spread[name] + 0.01 * g**2
                move = rate * (1 - epoch / epochs) * (mean[name] / (1 - 0.9**step)) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
                tagger.weights[name] = (tagger.weights[name] - move).astype(np.float32)
    return tagger
