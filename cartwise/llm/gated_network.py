"""A bidirectional gated recurrent network with attention pooling, in NumPy.

Inputs are windows of words.  A word enters as the sum of the vectors of its
features: the word itself and its character runs.  Feature 0 is padding or an
unknown feature and always has the zero vector.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class GatedNetwork:
    """Scores windows; ``features`` counts the known features, with 0 for none."""

    def __init__(self, features: int, size: int = 12, hidden: int = 8, seed: int = 1):
        rng = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        self.hidden = hidden
        self.weights = {
            "vectors": (0.05 * rng.normal(size=(features, size))).astype(np.float32),
            "enter": start(2, size, 3 * hidden) * (2 / size) ** 0.5,
            "shift": np.zeros((2, 3 * hidden), np.float32),
            "carry": start(2, hidden, 3 * hidden) * (2 / hidden) ** 0.5,
            "attend": start(2 * hidden),
            "out": start(2 * hidden),
            "bias": np.zeros(1, np.float32),
        }
        self.weights["vectors"][0] = 0
        self._means = {k: np.zeros_like(v) for k, v in self.weights.items()}
        self._squares = {k: np.zeros_like(v) for k, v in self.weights.items()}
        self._steps = 0

    def forward(self, windows: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, dict]:
        """Logits of windows (steps, batch, features) with ``filled`` (steps, batch) marking words."""
        w, h = self.weights, self.hidden
        steps, batch = filled.shape
        inputs = w["vectors"][windows[:, :, 0]]
        for place in range(1, windows.shape[2]):
            inputs += w["vectors"][windows[:, :, place]]
        mask = filled[:, :, None].astype(np.float32)
        states = np.zeros((2, steps + 1, batch, h), np.float32)
        gates = np.empty((2, steps, batch, 4 * h), np.float32)
        for side in (0, 1):
            entered = inputs @ w["enter"][side] + w["shift"][side]
            for i in range(steps):
                t = i if side == 0 else steps - 1 - i
                before = states[side, i]
                carried = before @ w["carry"][side]
                opened = _sigmoid(entered[t, :, : 2 * h] + carried[:, : 2 * h])
                reset, keep = opened[:, :h], opened[:, h:]
                new = np.tanh(entered[t, :, 2 * h :] + reset * carried[:, 2 * h :])
                gates[side, i] = np.concatenate((opened, new, carried[:, 2 * h :]), axis=1)
                states[side, i + 1] = before + mask[t] * (1 - keep) * (new - before)
        both = np.concatenate((states[0, 1:], states[1, :0:-1]), axis=2)
        weight = np.where(filled, both @ w["attend"], np.float32(-1e9))
        weight = np.exp(weight - weight.max(axis=0)) * filled
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = (weight[:, :, None] * both).sum(axis=0)
        return pooled @ w["out"] + w["bias"][0], {
            "windows": windows, "inputs": inputs, "mask": mask, "states": states,
            "gates": gates, "both": both, "weight": weight, "pooled": pooled,
        }

    def logits(self, windows: np.ndarray, filled: np.ndarray) -> np.ndarray:
        """The same logits as ``forward``, without what learning needs: rows are units, columns windows."""
        w, h = self.weights, self.hidden
        steps, batch = filled.shape
        inputs = w["vectors"][windows[:, :, 0]]
        for place in range(1, windows.shape[2]):
            inputs += w["vectors"][windows[:, :, place]]
        inputs = np.ascontiguousarray(inputs.reshape(steps * batch, -1).T)
        lengths = filled.sum(axis=0)
        shortest = int(lengths.min())
        halves = np.empty((2, steps, h, batch), np.float32)
        half = np.float32(0.5)
        for side in (0, 1):
            # sigmoid(x) is (1 + tanh(x / 2)) / 2: halve what enters the two gates once
            scale = np.repeat([0.5, 0.5, 1], h).astype(np.float32)[:, None]
            entered = (w["enter"][side].T * scale) @ inputs
            entered += w["shift"][side][:, None] * scale
            entered = entered.reshape(3 * h, steps, batch)
            carry = np.ascontiguousarray(w["carry"][side].T * scale)
            state = np.zeros((h, batch), np.float32)
            for t in range(steps) if side == 0 else range(steps - 1, -1, -1):
                carried = carry @ state
                opened = carried[: 2 * h]
                opened += entered[: 2 * h, t]
                np.tanh(opened, out=opened)
                opened *= half
                opened += half
                new = carried[2 * h :]
                new *= opened[:h]
                new += entered[2 * h :, t]
                np.tanh(new, out=new)
                following = halves[side, t]
                np.subtract(state, new, out=following)
                following *= opened[h:]
                following += new
                if t >= shortest:
                    np.copyto(following, state, where=t >= lengths)
                state = following
        attend, out = w["attend"].reshape(2, h), w["out"].reshape(2, h)
        weight = attend[0] @ halves[0] + attend[1] @ halves[1]
        value = out[0] @ halves[0] + out[1] @ halves[1]
        weight = np.where(filled, weight, np.float32(-1e9))
        weight = np.exp(weight - weight.max(axis=0)) * filled
        return (weight * value).sum(axis=0) / np.maximum(weight.sum(axis=0), 1e-9) + w["bias"][0]

    def gradients(self, error: np.ndarray, seen: dict) -> dict[str, np.ndarray]:
        """Gradients of the summed loss, given its derivative by each logit."""
        w, h = self.weights, self.hidden
        both, weight, mask, inputs = seen["both"], seen["weight"], seen["mask"], seen["inputs"]
        steps, batch = weight.shape
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["bias"][0] = error.sum()
        grads["out"] = error @ seen["pooled"]
        by_pooled = error[:, None] * w["out"]
        by_weight = (both * by_pooled).sum(axis=2)
        by_score = weight * (by_weight - (weight * by_weight).sum(axis=0))
        grads["attend"] = np.einsum("tb,tbh->h", by_score, both)
        by_both = weight[:, :, None] * by_pooled + by_score[:, :, None] * w["attend"]
        by_inputs = np.zeros_like(inputs)
        for side in (0, 1):
            by_entered = np.zeros((steps, batch, 3 * h), np.float32)
            by_state = np.zeros((batch, h), np.float32)
            for i in range(steps - 1, -1, -1):
                t = i if side == 0 else steps - 1 - i
                by_state = by_state + by_both[t, :, side * h : (side + 1) * h]
                before, gate = seen["states"][side, i], seen["gates"][side, i]
                reset, keep, new, carried = (gate[:, k * h : (k + 1) * h] for k in range(4))
                moved = mask[t] * by_state
                by_new = moved * (1 - keep) * (1 - new * new)
                by_keep = moved * (before - new) * keep * (1 - keep)
                by_reset = by_new * carried * reset * (1 - reset)
                by_entered[t] = np.concatenate((by_reset, by_keep, by_new), axis=1)
                by_carried = np.concatenate((by_reset, by_keep, by_new * reset), axis=1)
                grads["carry"][side] += before.T @ by_carried
                by_state = by_state - moved * (1 - keep) + by_carried @ w["carry"][side].T
            grads["shift"][side] = by_entered.sum(axis=(0, 1))
            grads["enter"][side] = np.einsum("tbe,tbg->eg", inputs, by_entered, optimize=True)
            by_inputs += by_entered @ w["enter"][side].T
        flat = by_inputs.reshape(-1, inputs.shape[2])
        for place in range(seen["windows"].shape[2]):
            features = seen["windows"][:, :, place].ravel()
            order = np.argsort(features, kind="stable")
            firsts = np.flatnonzero(np.diff(features[order], prepend=-1))
            grads["vectors"][features[order[firsts]]] += np.add.reduceat(flat[order], firsts, axis=0)
        grads["vectors"][0] = 0
        return grads

    def learn(self, windows: np.ndarray, filled: np.ndarray, labels: np.ndarray, rate: float, decay: float = 1e-4) -> float:
        """One Adam step on a batch; returns its mean loss."""
        logits, seen = self.forward(windows, filled)
        grads = self.gradients(((_sigmoid(logits) - labels) / len(labels)).astype(np.float32), seen)
        self._steps += 1
        fade = np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for name, grad in grads.items():
            mean, square, weight = self._means[name], self._squares[name], self.weights[name]
            mean += 0.1 * (grad - mean)
            square += 0.001 * (grad * grad - square)
            weight -= rate * (fade * mean / (np.sqrt(square) + 1e-8) + decay * weight)
        return float(np.mean(np.logaddexp(0, logits) - labels * logits))
