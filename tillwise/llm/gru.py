"""A small bidirectional gated recurrent network over bytes, in numpy.

One layer reads the bytes forwards, one backwards; both states of a position give the odds
of each label there. It is trained by backpropagation through time on windows of up to
``WINDOW`` bytes; windows of one length are computed together.
"""

from __future__ import annotations

import numpy as np

WINDOW = 24


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(-1, keepdims=True)
    return x - np.log(np.exp(x).sum(-1, keepdims=True))


class ByteGru:
    """``labels`` outputs per byte; parameters are plain arrays, so the model can be pickled."""

    def __init__(self, labels: int, hidden: int = 12, seed: int = 0):
        g = np.random.default_rng(seed)
        draw = lambda *shape: (g.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32)
        self.hidden, self.labels = hidden, labels
        # Per direction: a row per byte for the update, reset and candidate gates, and the
        # weights of the last state for them.
        self.p = {"x0": draw(256, 3 * hidden), "h0": draw(hidden, 3 * hidden),
                  "x1": draw(256, 3 * hidden), "h1": draw(hidden, 3 * hidden),
                  "out": draw(2 * hidden, labels), "bias": np.zeros(labels, np.float32)}

    def _run(self, data: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """States after each byte, (length, rows, hidden), and what backpropagation needs."""
        n, length, h = len(data), data.shape[1], self.hidden
        by_byte, weights = self.p[f"x{way}"], self.p[f"h{way}"]
        states, kept = np.empty((length, n, h), np.float32), []
        state = np.zeros((n, h), np.float32)
        for t in range(length) if way == 0 else range(length - 1, -1, -1):
            x = by_byte[data[:, t]]
            gates = _sigmoid(x[:, :2 * h] + state @ weights[:, :2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(x[:, 2 * h:] + (reset * state) @ weights[:, 2 * h:])
            kept.append((t, state, update, reset, new))
            state = state + update * (new - state)
            states[t] = state
        return states, kept

    def log_odds(self, data: np.ndarray) -> np.ndarray:
        """Log-probability of each label at each byte, (rows, length, labels)."""
        both = np.concatenate([self._run(data, 0)[0], self._run(data, 1)[0]], axis=2)
        return _log_softmax(both @ self.p["out"] + self.p["bias"]).transpose(1, 0, 2)

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all positions, and its gradients through time."""
        n, length, h = len(data), data.shape[1], self.hidden
        runs = [self._run(data, way) for way in (0, 1)]
        both = np.concatenate([states for states, _ in runs], axis=2)
        log_p = _log_softmax(both @ self.p["out"] + self.p["bias"])
        rows = np.arange(n)
        loss = -float(log_p[:, rows, labels].mean())
        wrong = np.exp(log_p)
        wrong[:, rows, labels] -= 1
        wrong /= n * length
        grads = {k: np.zeros_like(v) for k, v in self.p.items()}
        grads["out"] = np.tensordot(both, wrong, ((0, 1), (0, 1)))
        grads["bias"] = wrong.sum((0, 1))
        to_states = wrong @ self.p["out"].T
        for way in (0, 1):
            weights, back = self.p[f"h{way}"], np.zeros((n, h), np.float32)
            by_gate = np.empty((length, n, 3 * h), np.float32)
            for t, last, update, reset, new in reversed(runs[way][1]):
                back = back + to_states[t][:, way * h:(way + 1) * h]
                d_new = back * update * (1 - new * new)
                through = d_new @ weights[:, 2 * h:].T
                d_gates = np.concatenate([back * (new - last) * update * (1 - update),
                                          through * last * reset * (1 - reset)], axis=1)
                grads[f"h{way}"][:, :2 * h] += last.T @ d_gates
                grads[f"h{way}"][:, 2 * h:] += (reset * last).T @ d_new
                by_gate[t] = np.concatenate([d_gates, d_new], axis=1)
                back = back * (1 - update) + through * reset + d_gates @ weights[:, :2 * h].T
            order = np.argsort(data.T, axis=None, kind="stable")
            used, first = np.unique(data.T.ravel()[order], return_index=True)
            grads[f"x{way}"][used] = np.add.reduceat(by_gate.reshape(-1, 3 * h)[order], first)
        return loss, grads

    def fit(self, windows: list[bytes], labels: np.ndarray, steps: int = 500, rows: int = 512,
            rate: float = 0.02, seed: int = 0) -> "ByteGru":
        """Adam steps on random batches of windows of one length, longer ones more often."""
        g = np.random.default_rng(seed)
        lengths = np.array([len(w) for w in windows])
        groups = [np.flatnonzero(lengths == n) for n in np.unique(lengths[lengths > 0])]
        if not groups or self.labels < 2:
            return self
        odds = np.array([len(x) for x in groups], float)
        odds /= odds.sum()
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            group = groups[g.choice(len(groups), p=odds)]
            some = group if len(group) <= rows else g.choice(group, rows)
            data = np.frombuffer(b"".join([windows[i] for i in some]), np.uint8).reshape(len(some), -1)
            _, grads = self.gradients(data, labels[some])
            pace = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for k, grad in grads.items():
                mean[k] += 0.1 * (grad - mean[k])
                square[k] += 0.001 * (grad * grad - square[k])
                self.p[k] -= (pace * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
        return self
