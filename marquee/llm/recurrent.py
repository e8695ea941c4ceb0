"""A bidirectional GRU with attention pooling, implemented in NumPy.

Arrays have shape (time step, feature, batch), so that every gate is one contiguous block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left @ right.transpose(0, 2, 1)).sum(axis=0)


class BidirectionalRNN:
    """Bidirectional GRU that maps each window of input vectors to a single logit."""

    def __init__(self, input_size: int, hidden_size: int, rng: np.random.Generator):
        def init_weights(n_rows: int, n_cols: int) -> np.ndarray:
            return rng.normal(0, n_cols**-0.5, (n_rows, n_cols)).astype(np.float32)

        self.weights: Weights = {
            "attention": init_weights(1, 2 * hidden_size),
            "output": init_weights(1, 2 * hidden_size),
            "output bias": np.zeros(1, np.float32),
        }
        for direction in _DIRECTIONS:
            self.weights[f"{direction} input"] = init_weights(
                3 * hidden_size, input_size
            )
            self.weights[f"{direction} state"] = init_weights(
                3 * hidden_size, hidden_size
            )
            self.weights[f"{direction} bias"] = np.zeros(
                (3 * hidden_size, 1), np.float32
            )

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return one logit per window. `mask` has shape (step, batch) and is False for padding."""
        return self._forward(inputs, mask, {})[0]

    def gradients(
        self,
        inputs: np.ndarray,
        mask: np.ndarray,
        loss_grad: Callable[[np.ndarray], np.ndarray],
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the loss with respect to the weights and the inputs.

        `loss_grad` takes the logits and returns the gradient of the loss with respect to them.
        """
        caches = {direction: [] for direction in _DIRECTIONS}
        logits, states, attention, pooled = self._forward(inputs, mask, caches)
        d_logits = loss_grad(logits).astype(inputs.dtype)[None]
        d_pooled = self.weights["output"].T @ d_logits
        d_scores = attention * ((states - pooled) * d_pooled).sum(axis=1, keepdims=True)
        d_states = attention * d_pooled + self.weights["attention"].T * d_scores
        grads = {
            "attention": _outer_sum(d_scores, states),
            "output": d_logits @ pooled.T,
            "output bias": d_logits.sum(axis=1),
        }
        d_inputs = np.zeros_like(inputs)
        for (direction, order), d_h in zip(
            _DIRECTIONS.items(), np.split(d_states, 2, axis=1)
        ):
            d_x_proj, grads[f"{direction} state"] = self._unroll_back(
                direction, caches[direction], d_h[order]
            )
            grads[f"{direction} input"] = _outer_sum(d_x_proj, inputs[order])
            grads[f"{direction} bias"] = d_x_proj.sum(axis=(0, 2))[:, None]
            d_inputs[order] += self.weights[f"{direction} input"].T @ d_x_proj
        return grads, d_inputs

    def _forward(self, inputs: np.ndarray, mask: np.ndarray, caches: dict) -> tuple:
        direction_states = [
            self._unroll(direction, inputs[order], caches.get(direction))[order]
            for direction, order in _DIRECTIONS.items()
        ]
        states = np.concatenate(direction_states, axis=1)
        scores = np.where(mask[:, None], self.weights["attention"] @ states, -1e4)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("sw,sfw->fw", attention[:, 0], states)
        logits = (self.weights["output"] @ pooled)[0] + self.weights["output bias"]
        return logits, states, attention, pooled

    def _unroll(
        self, direction: str, inputs: np.ndarray, cache: list | None
    ) -> np.ndarray:
        w_ih, w_hh, bias = (
            self.weights[f"{direction} {key}"] for key in ("input", "state", "bias")
        )
        hidden_size = w_hh.shape[1]
        states = np.empty((len(inputs), hidden_size, inputs.shape[2]), inputs.dtype)
        state = np.zeros_like(states[0])
        for step, x in enumerate(inputs):
            x_proj, h_proj = w_ih @ x + bias, w_hh @ state
            gates = sigmoid(x_proj[hidden_size:] + h_proj[hidden_size:])
            reset = gates[:hidden_size]
            update = gates[hidden_size:]
            candidate = np.tanh(x_proj[:hidden_size] + reset * h_proj[:hidden_size])
            if cache is not None:
                cache.append((state, h_proj[:hidden_size], reset, update, candidate))
            states[step] = state = candidate + update * (state - candidate)
        return states

    def _unroll_back(self, direction: str, cache: list, d_states: np.ndarray) -> tuple:
        """Backpropagate through time to get input projection and recurrent weight gradients."""
        w_hh = self.weights[f"{direction} state"]
        d_x_proj = []
        d_w_hh = np.zeros_like(w_hh)
        d_state = 0
        for (h_prev, h_proj, reset, update, candidate), d_out in zip(
            cache[::-1], d_states[::-1]
        ):
            d_state = d_state + d_out
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * h_proj * reset * (1 - reset)
            d_update = d_state * (h_prev - candidate) * update * (1 - update)
            d_x_proj.append(np.concatenate((d_candidate, d_reset, d_update)))
            d_h_proj = np.concatenate((d_candidate * reset, d_reset, d_update))
            d_w_hh += d_h_proj @ h_prev.T
            d_state = d_state * update + w_hh.T @ d_h_proj
        return np.stack(d_x_proj[::-1]), d_w_hh


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, lr: float) -> None:
        self._steps += 1
        lr *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )
