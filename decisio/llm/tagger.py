"""A character-level bidirectional LSTM with CRF transitions, in NumPy."""

from __future__ import annotations

import numpy as np

SYMBOLS = 129  # ASCII, and one for every other character
HIDDEN = 12


def symbols(points: np.ndarray) -> np.ndarray:
    return np.minimum(points, SYMBOLS - 1).astype(np.int16)


class Tagger:
    """Emission scores from two LSTMs that read a window in both directions, tag transitions from a CRF."""

    def __init__(self, tags: int, seed: int = 0):
        random = np.random.default_rng(seed)
        h = HIDDEN
        shapes = {"x0": (SYMBOLS, 4 * h), "u0": (h, 4 * h), "x1": (SYMBOLS, 4 * h), "u1": (h, 4 * h),
                  "out": (2 * h, tags), "bias": (tags,), "step": (tags, tags)}
        self.p = {name: random.normal(0, 0.2, shape).astype(np.float32) for name, shape in shapes.items()}
        for name in ("x0", "x1"):
            self.p[name][:, h : 2 * h] += 1  # remember by default

    def run(self, seen: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states of one LSTM over windows (time first), and what its gradient needs."""
        x, u, h = self.p[f"x{way}"], self.p[f"u{way}"], HIDDEN
        state = memory = np.zeros((seen.shape[1], h), np.float32)
        states, kept = np.empty((*seen.shape, h), np.float32), []
        for t, now in enumerate(seen):
            gates = x[now] + state @ u
            gates[:, : 3 * h] *= 0.5
            gates = np.tanh(gates)
            gates[:, : 3 * h] = gates[:, : 3 * h] * 0.5 + 0.5  # in, keep, out; the last quarter is the new content
            before, memory = memory, gates[:, h : 2 * h] * memory + gates[:, :h] * gates[:, 3 * h :]
            squashed = np.tanh(memory)
            kept.append((state, before, gates, squashed))
            state = states[t] = gates[:, 2 * h : 3 * h] * squashed
        return states, kept

    def back(self, seen: np.ndarray, way: str, kept: list, from_out: np.ndarray, grads: dict) -> None:
        u, h = self.p[f"u{way}"], HIDDEN
        d_state = d_memory = np.zeros((seen.shape[1], h), np.float32)
        for t in range(len(seen) - 1, -1, -1):
            state, before, gates, squashed = kept[t]
            i, f, o, g = (gates[:, k * h : (k + 1) * h] for k in range(4))
            d_state = d_state + from_out[t]
            d_memory = d_memory + d_state * o * (1 - squashed**2)
            d = np.concatenate([d_memory * g * i * (1 - i), d_memory * before * f * (1 - f),
                                d_state * squashed * o * (1 - o), d_memory * i * (1 - g**2)], axis=1)
            np.add.at(grads[f"x{way}"], seen[t], d)
            grads[f"u{way}"] += state.T @ d
            d_state, d_memory = d @ u.T, d_memory * f

    def emissions(self, windows: np.ndarray) -> np.ndarray:
        """Tag scores for windows of symbols: (windows, length) to (windows, length, tags)."""
        seen = windows.T
        both = np.concatenate([self.run(seen, "0")[0], self.run(seen[::-1], "1")[0][::-1]], axis=2)
        return (both @ self.p["out"] + self.p["bias"]).transpose(1, 0, 2)

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its gradients."""
        seen, want, n = windows.T, tags.T, len(windows)
        (ahead, kept0), (behind, kept1) = self.run(seen, "0"), self.run(seen[::-1], "1")
        both = np.concatenate([ahead, behind[::-1]], axis=2)
        scores = both @ self.p["out"] + self.p["bias"]
        top = scores.max(axis=2, keepdims=True)
        weight, step = np.exp(scores - top), np.exp(self.p["step"])
        left, right = np.empty_like(weight), np.ones_like(weight)
        loss = -float(top.sum())
        for t in range(len(seen)):
            now = weight[t] * (left[t - 1] @ step if t else 1)
            total = now.sum(axis=1, keepdims=True)
            left[t] = now / total
            loss -= float(np.log(total).sum())
        for t in range(len(seen) - 2, -1, -1):
            now = (right[t + 1] * weight[t + 1]) @ step.T
            right[t] = now / now.sum(axis=1, keepdims=True)
        chance = left * right
        chance /= chance.sum(axis=2, keepdims=True)
        pairs = left[:-1, :, :, None] * step * (right[1:] * weight[1:])[:, :, None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        loss += float(np.take_along_axis(scores, want[:, :, None].astype(np.int64), 2).sum() + self.p["step"][want[:-1], want[1:]].sum())
        grads = {name: np.zeros_like(value) for name, value in self.p.items()}
        grads["step"] = pairs.sum(axis=(0, 1)) / n
        np.add.at(grads["step"], (want[:-1], want[1:]), -1 / n)
        d = chance / n
        np.put_along_axis(d, want[:, :, None].astype(np.int64), np.take_along_axis(d, want[:, :, None].astype(np.int64), 2) - 1 / n, 2)
        grads["bias"] = d.sum(axis=(0, 1))
        grads["out"] = np.einsum("tnh,tnk->hk", both, d)
        d_both = d @ self.p["out"].T
        self.back(seen, "0", kept0, d_both[:, :, :HIDDEN], grads)
        self.back(seen[::-1], "1", kept1, d_both[::-1, :, HIDDEN:], grads)
        return -loss / n, grads

    def train(self, windows: np.ndarray, tags: np.ndarray, steps: int, batch: int = 64, rate: float = 0.03) -> Tagger:
        """Adam over random batches, with a rate that falls to zero."""
        random = np.random.default_rng(1)
        mean = {name: np.zeros_like(value) for name, value in self.p.items()}
        square = {name: np.zeros_like(value) for name, value in self.p.items()}
        for done in range(1, steps + 1):
            some = random.integers(0, len(windows), batch)
            _, grads = self.gradients(windows[some], tags[some])
            for name, grad in grads.items():
                grad = np.clip(grad, -5, 5)
                mean[name] += 0.1 * (grad - mean[name])
                square[name] += 0.01 * (grad**2 - square[name])
                move = (mean[name] / (1 - 0.9**done)) / (np.sqrt(square[name] / (1 - 0.99**done)) + 1e-6)
                self.p[name] -= (rate * (1 - done / (steps + 1)) * move).astype(np.float32)
        return self

    def decode(self, scores: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The best tags of stretches of a long row of scores; each stretch is decoded as one sequence."""
        order = np.argsort(start - end, kind="stable")
        start, size = start[order], (end - start)[order]
        tags = np.zeros(len(scores), np.int8)
        if not len(start):
            return tags
        best, came = scores[start].copy(), []
        for t in range(1, size[0]):
            n = int(np.searchsorted(-size, -t, "left"))  # stretches longer than t
            paths = best[:n, :, None] + self.p["step"]
            came.append(paths.argmax(axis=1).astype(np.int8))
            best[:n] = paths.max(axis=1) + scores[start[:n] + t]
        now = best.argmax(axis=1)
        for t in range(size[0] - 1, -1, -1):
            n = int(np.searchsorted(-size, -t, "left"))
            tags[start[:n] + t] = now[:n]
            if t:
                now[:n] = came[t - 1][np.arange(n), now[:n]]
        return tags
