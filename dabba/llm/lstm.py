"""A small bidirectional LSTM in numpy that labels every step of a sequence."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BiLSTM:
    """Gives each step of a batch of padded sequences the log odds of label 1."""

    def __init__(self, inputs: int, hidden: int = 12, seed: int = 0):
        random = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {"out": random.normal(0, 0.1, 2 * hidden), "bias": np.zeros(1)}
        for side in ("ahead", "back"):
            self.weights[f"{side}_in"] = random.normal(0, inputs**-0.5, (inputs, 4 * hidden))
            self.weights[f"{side}_own"] = random.normal(0, hidden**-0.5, (hidden, 4 * hidden))
            start = np.zeros(4 * hidden)
            start[:hidden] = 1.0  # remember at first
            self.weights[f"{side}_bias"] = start

    def _run(self, side: str, x: np.ndarray, real: np.ndarray):
        """States of one direction over ``x`` (steps, batch, inputs); padding leaves them unchanged."""
        w, h = self.weights, self.hidden
        given = x @ w[f"{side}_in"] + w[f"{side}_bias"]
        state = cell = np.zeros((x.shape[1], h))
        states, trace = [], []
        for t in range(len(x)):
            gates = given[t] + state @ w[f"{side}_own"]
            keep, let, show = (_sigmoid(gates[:, i * h : (i + 1) * h]) for i in range(3))
            new = np.tanh(gates[:, 3 * h :])
            on = real[t][:, None]
            next_cell = np.where(on, keep * cell + let * new, cell)
            squashed = np.tanh(next_cell)
            trace.append((keep, let, show, new, cell, squashed, state, on))
            state, cell = np.where(on, show * squashed, state), next_cell
            states.append(state)
        return np.stack(states), trace

    def _both(self, x: np.ndarray, real: np.ndarray):
        ahead, trace_a = self._run("ahead", x, real)
        back, trace_b = self._run("back", x[::-1], real[::-1])
        return np.concatenate([ahead, back[::-1]], axis=2), trace_a, trace_b

    def log_odds(self, x: np.ndarray, real: np.ndarray) -> np.ndarray:
        states, _, _ = self._both(x, real)
        return states @ self.weights["out"] + self.weights["bias"]

    def gradients(self, x: np.ndarray, real: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
        """Mean cross-entropy over the real steps, and its gradient for every weight."""
        states, trace_a, trace_b = self._both(x, real)
        odds = states @ self.weights["out"] + self.weights["bias"]
        p, n = _sigmoid(odds), real.sum()
        loss = -(np.log(np.where(labels, p, 1 - p) + 1e-12) * real).sum() / n
        error = (p - labels) * real / n
        slopes = {"out": np.einsum("tb,tbh->h", error, states), "bias": np.array([error.sum()])}
        pushed = error[:, :, None] * self.weights["out"]
        h = self.hidden
        for side, trace, push, given in (("ahead", trace_a, pushed[:, :, :h], x), ("back", trace_b, pushed[::-1, :, h:], x[::-1])):
            own = self.weights[f"{side}_own"]
            d_own, d_gates = np.zeros_like(own), np.zeros((len(x), x.shape[1], 4 * h))
            d_state = d_cell = np.zeros((x.shape[1], h))
            for t in reversed(range(len(x))):
                keep, let, show, new, cell, squashed, state, on = trace[t]
                total = push[t] + d_state
                c = d_cell + np.where(on, total * show * (1 - squashed**2), 0)
                gates = np.concatenate(
                    [c * cell * keep * (1 - keep), c * new * let * (1 - let), total * squashed * show * (1 - show), c * let * (1 - new**2)],
                    axis=1,
                ) * on
                d_gates[t] = gates
                d_own += state.T @ gates
                d_state = np.where(on, gates @ own.T, total)
                d_cell = np.where(on, c * keep, d_cell)
            slopes[f"{side}_own"] = d_own
            slopes[f"{side}_in"] = np.einsum("tbi,tbg->ig", given, d_gates, optimize=True)
            slopes[f"{side}_bias"] = d_gates.sum((0, 1))
        return loss, slopes

    def fit(self, batches: list, epochs: int, rate: float = 0.02) -> float:
        """Adam over ``batches`` of (x, real, labels); returns the last mean loss."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step, last = 0, 0.0
        for _ in range(epochs):
            last = 0.0
            for x, real, labels in batches:
                loss, slopes = self.gradients(x, real, labels)
                step, last = step + 1, last + loss / len(batches)
                for k, g in slopes.items():
                    g = np.clip(g, -1, 1)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    self.weights[k] -= rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        return last
