"""A bidirectional gated recurrent unit (GRU) network that labels every byte of a segment.

Segments are the columns of a byte array of shape (time, batch). Given input terms ``x`` looked up
by byte and recurrent terms ``u`` from the previous hidden state (Cho et al., 2014):

    update = sigmoid(x0 + u0), reset = sigmoid(x1 + u1), candidate = tanh(x2 + reset * u2)
    state = candidate + update * (previous state - candidate)
"""

from typing import NamedTuple, Self

import numpy as np

_DIRECTIONS = (slice(None), slice(None, None, -1))


class GruNetwork(NamedTuple):
    """The network weights. The first three fields have one entry per direction."""

    inputs: np.ndarray  # direction, gate, byte, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    readout: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label

    @classmethod
    def untrained(cls, num_labels: int, units: int, rng: np.random.Generator) -> Self:
        shapes = (
            (2, 3, 256, units),
            (2, 3, units, units),
            (2, num_labels, units),
            (num_labels,),
        )
        return cls(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))

    def probabilities(self, segments: np.ndarray) -> np.ndarray:
        """Return each label's probability at each position, with shape (label, time, batch)."""
        return self._read(
            [self._run(i, segments[order]) for i, order in enumerate(_DIRECTIONS)]
        )

    def gradient(
        self, segments: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> Self:
        """Compute the gradient of the weighted cross-entropy loss, summed over positions."""
        caches = ([], [])
        directions = list(enumerate(_DIRECTIONS))
        states = [self._run(i, segments[order], caches[i]) for i, order in directions]
        d_logits = self._read(states)
        d_logits[labels, :, np.arange(len(labels))] -= 1
        d_logits *= weights
        grads = (
            self._run_back(i, segments[order], states[i], caches[i], d_logits[:, order])
            for i, order in directions
        )
        return GruNetwork(*map(np.stack, zip(*grads)), d_logits.sum(axis=(1, 2)))

    def _run(
        self, direction: int, segments: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Run one direction's forward pass and return its hidden states, the zero state first.

        If ``cache`` is given, each step's activations are appended to it for backpropagation.
        """
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        steps, batch_size = segments.shape
        states = np.empty((steps + 1, batch_size, inputs.shape[-1]), inputs.dtype)
        states[0] = 0
        for step, prev_state in enumerate(states[:-1]):
            x = inputs.take(segments[step], axis=1)
            u = prev_state @ recurrent
            gates, candidate = x[:2], x[2]
            gates += u[:2]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            candidate += gates[1] * u[2]
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=states[step + 1])
            state *= gates[0]
            state += candidate
            if cache is not None:
                cache.append((*x, u[2]))
        return states

    def _read(self, states: list[np.ndarray]) -> np.ndarray:
        logits = self.bias[:, None, None]
        for readout, h, order in zip(self.readout, states, _DIRECTIONS):
            flat = h[1:].reshape(-1, h.shape[-1])
            logits = (
                logits
                + (readout @ flat.T).reshape(len(readout), len(h) - 1, -1)[:, order]
            )
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)

    def _run_back(
        self,
        direction: int,
        segments: np.ndarray,
        states: np.ndarray,
        cache: list,
        d_logits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backpropagate through time for one direction's input, recurrent and readout gradients."""
        d_output = np.tensordot(d_logits, self.readout[direction], axes=(0, 0))
        recurrent_t = self.recurrent[direction].transpose(0, 2, 1).copy()
        units = states.shape[-1]
        d_x = np.empty((3, *d_output.shape), states.dtype)
        d_u, d_state = np.empty_like(d_x), 0
        for step in reversed(range(len(cache))):
            update, reset, candidate, u2 = cache[step]
            d_state = d_state + d_output[step]
            d_preactivation = d_state * (1 - update) * (1 - candidate * candidate)
            d_u[0, step] = d_state * (states[step] - candidate) * update * (1 - update)
            d_u[1, step] = d_preactivation * u2 * reset * (1 - reset)
            d_u[2, step] = d_preactivation * reset
            d_x[2, step] = d_preactivation
            d_state = d_state * update + (d_u[:, step] @ recurrent_t).sum(axis=0)
        d_x[:2] = d_u[:2]

        flat_indices = (
            segments.astype(np.intp)[..., None] * units + np.arange(units)
        ).ravel()
        d_inputs = np.array(
            [np.bincount(flat_indices, grad.ravel(), 256 * units) for grad in d_x]
        )
        d_recurrent = states[:-1].reshape(-1, units).T @ d_u.reshape(3, -1, units)
        d_readout = np.tensordot(d_logits, states[1:], axes=2)
        return (
            d_inputs.reshape(3, 256, units).astype(states.dtype),
            d_recurrent,
            d_readout,
        )


def train(
    segments: np.ndarray,
    mask: np.ndarray,
    labels: np.ndarray,
    units: int,
    steps: int,
    batch_size: int = 64,
    learning_rate: float = 0.03,
) -> GruNetwork:
    """Train a network with Adam on segments with one label each, numbered consecutively from 0.

    Only positions where ``mask`` is true contribute to the loss. Batches are drawn by
    class-balanced sampling with a fixed seed.
    """
    rng = np.random.default_rng(0)
    network = GruNetwork.untrained(labels.max() + 1, units, rng)
    inverse_freq = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels), (steps, batch_size), p=inverse_freq / inverse_freq.sum()
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, indices in enumerate(batches, start=1):
        weights = mask[:, indices] / np.float32(mask[:, indices].sum())
        grads = network.gradient(segments[:, indices], labels[indices], weights)
        grad_norm = float(
            np.sqrt(sum(np.square(param_grad).sum() for param_grad in grads))
        )
        step_size = learning_rate * min(1, 2 * (1 - (step - 1) / steps))
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            grad = grad / max(grad_norm, 1)
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            param -= (
                step_size * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return network
