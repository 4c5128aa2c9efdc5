"""A bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

STATES = 12


def _gate(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class RecurrentNetwork:
    """Reads windows (steps, windows, inputs) forwards and backwards at once; an
    attention weight per step pools the states into one logit per window."""

    def __init__(self, n_inputs: int, states: int = STATES, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.states = states
        self.w = {
            "input": draw(2, n_inputs, 3 * states), "state": draw(2, states, 3 * states),
            "bias": np.zeros((2, 1, 3 * states), np.float32), "look": draw(2 * states, 1)[:, 0] * np.float32(0.1),
            "out": draw(2 * states, 1)[:, 0], "out_bias": np.zeros(1, np.float32)}

    def _run(self, x: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """States (steps, 2, windows, states), aligned to the steps of ``x``."""
        steps, n, _ = x.shape
        h, k, w = np.zeros((2, n, self.states), np.float32), self.states, self.w
        out, tape = np.empty((steps, 2, n, k), np.float32), []
        for t in range(steps):
            both = np.stack((x[t], x[steps - 1 - t]))
            from_input = both @ w["input"] + w["bias"]
            from_state = h @ w["state"]
            gates = _gate(from_input[..., :2 * k] + from_state[..., :2 * k])
            update, reset = gates[..., :k], gates[..., k:]
            new = np.tanh(from_input[..., 2 * k:] + reset * from_state[..., 2 * k:])
            if keep:
                tape.append((both, h, update, reset, new, from_state[..., 2 * k:]))
            h = new + update * (h - new)
            out[t, 0], out[steps - 1 - t, 1] = h[0], h[1]
        return out, tape

    def _pool(self, out: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        k, w = self.states, self.w
        look = out[:, 0] @ w["look"][:k] + out[:, 1] @ w["look"][k:]
        look = np.where(mask, look, -1e9)
        share = np.exp(look - look.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.concatenate(((share[..., None] * out[:, 0]).sum(axis=0), (share[..., None] * out[:, 1]).sum(axis=0)), axis=1)
        return share, pooled, pooled @ w["out"] + w["out_bias"]

    def logits(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return self._pool(self._run(x, False)[0], mask)[2]

    def gradients(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean logistic loss and its derivative for every weight."""
        k, w, steps = self.states, self.w, len(x)
        out, tape = self._run(x, True)
        share, pooled, logit = self._pool(out, mask)
        loss = float(np.mean(np.logaddexp(0, logit) - label * logit))
        d_logit = ((1 / (1 + np.exp(-logit)) - label) / len(label)).astype(np.float32)
        grad = {name: np.zeros_like(v) for name, v in w.items()}
        grad["out"], grad["out_bias"] = pooled.T @ d_logit, d_logit.sum(keepdims=True)
        d_pooled = d_logit[:, None] * w["out"]
        sides = np.stack((d_pooled[:, :k], d_pooled[:, k:]))
        d_share = np.einsum("tsnk,snk->tn", out, sides)
        d_look = share * (d_share - (share * d_share).sum(axis=0))
        grad["look"] = np.concatenate([np.einsum("tn,tnk->k", d_look, out[:, s]) for s in (0, 1)])
        d_out = share[:, None, :, None] * sides + d_look[:, None, :, None] * w["look"].reshape(2, 1, k)
        d_h = np.zeros_like(out[0])
        for t in range(steps - 1, -1, -1):
            both, before, update, reset, new, candidate = tape[t]
            d_h = d_h + np.stack((d_out[t, 0], d_out[steps - 1 - t, 1]))
            d_new = d_h * (1 - update) * (1 - new * new)
            d_update = d_h * (before - new) * update * (1 - update)
            d_reset = d_new * candidate * reset * (1 - reset)
            d_input = np.concatenate((d_update, d_reset, d_new), axis=-1)
            d_state = np.concatenate((d_update, d_reset, d_new * reset), axis=-1)
            grad["input"] += both.transpose(0, 2, 1) @ d_input
            grad["state"] += before.transpose(0, 2, 1) @ d_state
            grad["bias"] += d_input.sum(axis=1, keepdims=True)
            d_h = d_h * update + d_state @ w["state"].transpose(0, 2, 1)
        return loss, grad

    def fit(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray, weight_steps: int = 1500, batch: int = 128,
            rate: float = 0.01, seed: int = 13) -> None:
        """Adam on random batches, half of each label; the step size falls to zero."""
        rng = np.random.default_rng(seed)
        sides = [np.flatnonzero(label == v) for v in (0, 1)]
        if not all(map(len, sides)):
            return
        mean = {n: np.zeros_like(v) for n, v in self.w.items()}
        square = {n: np.zeros_like(v) for n, v in self.w.items()}
        for step in range(1, weight_steps + 1):
            rows = np.concatenate([rng.choice(s, batch // 2) for s in sides])
            _, grad = self.gradients(x[:, rows], mask[:, rows], label[rows])
            now = rate * (1 - step / (weight_steps + 1))
            for n, g in grad.items():
                g = np.clip(g, -1, 1) + 1e-4 * self.w[n]
                mean[n] += 0.1 * (g - mean[n])
                square[n] += 0.01 * (g * g - square[n])
                self.w[n] -= (now * (mean[n] / (1 - 0.9 ** step)) / (np.sqrt(square[n] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
