"""Character tagger: a bidirectional LSTM whose scores feed a linear-chain CRF, in numpy."""

from __future__ import annotations

import numpy as np

HIDDEN = 16
CHARS = 97  # printable ASCII, everything else, and padding


def codes(text: str) -> np.ndarray:
    """Character classes: 1 to 95 for printable ASCII, 0 for any other character."""
    c = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.int64) - 31
    return np.where((c > 0) & (c < 96), c, 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Tagger:
    """Parameters by name; ``f`` reads forwards and ``b`` backwards. Transitions that ``allowed`` rules out stay impossible."""

    def __init__(self, allowed: np.ndarray, seed: int = 0):
        rnd, tags = np.random.default_rng(seed), len(allowed)
        self.forbidden = np.where(allowed, 0, -1e4).astype(np.float32)
        self.p = {"out": rnd.normal(0, 0.2, (2 * HIDDEN, tags)), "bias": np.zeros(tags), "move": np.zeros((tags, tags))}
        for way in "fb":
            self.p[way + "x"] = rnd.normal(0, 0.3, (CHARS, 4 * HIDDEN))
            self.p[way + "h"] = rnd.normal(0, 0.25, (HIDDEN, 4 * HIDDEN))
            self.p[way + "x"][:, HIDDEN : 2 * HIDDEN] += 1  # remember by default
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _read(self, c: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """Hidden states [step, row, unit] over codes [step, row]."""
        h = cell = np.zeros((c.shape[1], HIDDEN), np.float32)
        out = np.empty((*c.shape, HIDDEN), np.float32)
        for t in range(len(c)) if way == "f" else range(len(c) - 1, -1, -1):
            z = self.p[way + "x"][c[t]] + h @ self.p[way + "h"]
            gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            before, last = cell, h
            cell = f * cell + i * new
            squashed = np.tanh(cell)
            h = out[t] = o * squashed
            if trace is not None:
                trace.append((t, i, f, o, new, before, last, squashed))
        return out

    def scores(self, c: np.ndarray) -> np.ndarray:
        """Tag scores [row, step, tag] of windows given as codes [row, step]."""
        both = np.concatenate([self._read(c.T, "f"), self._read(c.T, "b")], 2)
        return (both @ self.p["out"] + self.p["bias"]).transpose(1, 0, 2)

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """Most likely tags of one text, given its scores [step, tag]."""
        move, back = self.p["move"] + self.forbidden, np.empty(scores.shape, np.int64)
        best = scores[0] + self.forbidden[0]  # a text starts as if plain text came before
        for t in range(1, len(scores)):
            through = best[:, None] + move
            back[t] = through.argmax(0)
            best = through.max(0) + scores[t]
        path = np.empty(len(scores), np.int64)
        path[-1] = best.argmax()
        for t in range(len(scores) - 1, 0, -1):
            path[t - 1] = back[t][path[t]]
        return path

    def _gradients(self, c: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of tags y [step, row]."""
        steps, rows = c.shape
        traces = {"f": [], "b": []}
        both = np.concatenate([self._read(c, way, traces[way]) for way in "fb"], 2)
        scores = both @ self.p["out"] + self.p["bias"]
        move = self.p["move"] + self.forbidden

        def log_sum(x, axis):
            top = x.max(axis, keepdims=True)
            return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)

        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0] + self.forbidden[0]
        for t in range(1, steps):
            ahead[t] = log_sum(ahead[t - 1][:, :, None] + move, 1) + scores[t]
        for t in range(steps - 2, -1, -1):
            behind[t] = log_sum(move + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = log_sum(ahead[-1], 1)
        d_scores = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + move + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None])
        g = {"move": pairs.sum((0, 1))}
        np.subtract.at(g["move"], (y[:-1].ravel(), y[1:].ravel()), 1)
        d_scores[np.arange(steps)[:, None], np.arange(rows), y] -= 1
        g["out"] = both.reshape(-1, 2 * HIDDEN).T @ d_scores.reshape(-1, d_scores.shape[2])
        g["bias"] = d_scores.sum((0, 1))
        d_both = d_scores @ self.p["out"].T
        for way, d_out in (("f", d_both[:, :, :HIDDEN]), ("b", d_both[:, :, HIDDEN:])):
            d_z = np.empty((steps, rows, 4 * HIDDEN), np.float32)
            dh = dc = np.zeros((rows, HIDDEN), np.float32)
            g[way + "h"] = np.zeros_like(self.p[way + "h"])
            for t, i, f, o, new, before, last, squashed in reversed(traces[way]):
                dh = dh + d_out[t]
                dc = dc + dh * o * (1 - squashed**2)
                d_z[t] = np.hstack([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)])
                g[way + "h"] += last.T @ d_z[t]
                dh, dc = d_z[t] @ self.p[way + "h"].T, dc * f
            one_hot = (np.arange(CHARS)[:, None] == c.ravel()).astype(np.float32)
            g[way + "x"] = one_hot @ d_z.reshape(-1, 4 * HIDDEN)
        return {k: v / rows for k, v in g.items()}

    def fit(self, c: np.ndarray, y: np.ndarray, passes: int, batch: int = 64, rate: float = 0.02, seed: int = 0) -> Tagger:
        """Adam over shuffled batches of windows c and tags y [row, step]; the rate falls linearly."""
        rnd = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        order = np.concatenate([rnd.permutation(len(c)) for _ in range(passes)])
        steps = max(1, len(order) // batch)
        for n in range(steps):
            rows = order[n * batch : (n + 1) * batch]
            g = self._gradients(c[rows].T, y[rows].T)
            scale = min(1.0, 5 / (np.sqrt(sum(float((v**2).sum()) for v in g.values())) + 1e-9))
            for k, v in g.items():
                mean[k] = 0.9 * mean[k] + 0.1 * scale * v
                square[k] = 0.99 * square[k] + 0.01 * (scale * v) ** 2
                step = mean[k] / (1 - 0.9 ** (n + 1)) / (np.sqrt(square[k] / (1 - 0.99 ** (n + 1))) + 1e-8)
                self.p[k] = (self.p[k] - rate * (1 - n / steps) * step).astype(np.float32)
        return self
