"""A bidirectional LSTM in NumPy that predicts the log-odds of a binary label for each item in a sequence.

All sequences are packed into the rows of one matrix; sequence ``s`` spans rows ``offsets[s]`` up to
``offsets[s + 1]``. Each time step processes all active sequences in both directions, and finished sequences
leave the batch, so no padding is needed.
"""

from typing import NamedTuple, Self

import numpy as np

from earshot.llm.arrays import lengths_to_offsets


class _Step(NamedTuple):
    rows: np.ndarray
    inputs: np.ndarray
    earlier_cell: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    exposed: np.ndarray


class BiLSTM(NamedTuple):
    """A linear feature embedding, one LSTM per direction, and a linear output layer over both hidden states."""

    embedding: np.ndarray
    cell_weights: np.ndarray
    cell_bias: np.ndarray
    readout: np.ndarray
    readout_bias: np.ndarray

    @classmethod
    def random(cls, n_features: int, hidden_size: int, seed: int) -> Self:
        """Create a randomly initialised network, with a forget gate bias of 1 so cells initially retain state."""
        normal = np.random.default_rng(seed).standard_normal
        bias = np.zeros((2, 1, 4 * hidden_size))
        bias[..., hidden_size : 2 * hidden_size] = 1
        parameters = (
            0.05 * normal((n_features, hidden_size)),
            normal((2, 2 * hidden_size, 4 * hidden_size)) / np.sqrt(2 * hidden_size),
            bias,
            normal((2, hidden_size)) / np.sqrt(2 * hidden_size),
            np.zeros(1),
        )
        return cls(*(parameter.astype(np.float32) for parameter in parameters))

    def log_odds(self, embedded: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of ``embedded``, which is ``features @ embedding``."""
        return self._read_out(self._run(embedded, offsets, None))

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Self:
        """Compute the gradient of the mean cross-entropy for each parameter by backpropagation through time."""
        embedded, tape = features @ self.embedding, []
        states = self._run(embedded, offsets, tape)
        d_logits = (_sigmoid(self._read_out(states)) - labels) / len(labels)
        hidden_size = self.readout.shape[1]
        d_weights, d_bias, d_embedded = map(
            np.zeros_like, (self.cell_weights, self.cell_bias, states)
        )
        d_next_state, d_next_cell = np.zeros(
            (2, 2, len(offsets) - 1, hidden_size), states.dtype
        )
        for rows, inputs, prev_cell, gates, candidate, cell_tanh in reversed(tape):
            n_active = rows.shape[1]
            input_gate, forget_gate, output_gate = np.split(gates, 3, axis=2)
            d_state = (
                d_next_state[:, :n_active]
                + d_logits[rows][..., None] * self.readout[:, None]
            )
            d_cell = d_next_cell[:, :n_active] + d_state * output_gate * (
                1 - cell_tanh**2
            )
            d_gates = np.concatenate(
                [d_cell * candidate, d_cell * prev_cell, d_state * cell_tanh], axis=2
            )
            d_preact = np.concatenate(
                [
                    d_gates * gates * (1 - gates),
                    d_cell * input_gate * (1 - candidate**2),
                ],
                axis=2,
            )
            d_weights += inputs.mT @ d_preact
            d_bias += d_preact.sum(axis=1, keepdims=True)
            d_inputs = d_preact @ self.cell_weights.mT
            d_embedded[[[0], [1]], rows] = d_inputs[..., :hidden_size]
            d_next_state[:, :n_active], d_next_cell[:, :n_active] = (
                d_inputs[..., hidden_size:],
                d_cell * forget_gate,
            )
        d_embedding = features.T @ d_embedded.sum(axis=0)
        return type(self)(
            d_embedding,
            d_weights,
            d_bias,
            d_logits @ states,
            d_logits.sum(keepdims=True),
        )

    def _run(
        self, embedded: np.ndarray, offsets: np.ndarray, tape: list[_Step] | None
    ) -> np.ndarray:
        """Run the forward pass and return each row's hidden state in both directions.

        If ``tape`` is given, the activations needed for backpropagation are appended to it.
        """
        hidden_size = self.readout.shape[1]
        lengths = np.diff(offsets)
        length_order = np.argsort(-lengths, kind="stable")
        start_rows = np.stack([offsets[:-1], offsets[1:] - 1])[:, length_order]
        states = np.zeros((2, len(embedded), hidden_size), embedded.dtype)
        state = cell = np.zeros((2, len(lengths), hidden_size), embedded.dtype)
        for step, n_active in enumerate(
            len(lengths) - lengths_to_offsets(np.bincount(lengths))[1:-1]
        ):
            rows = start_rows[:, :n_active] + [[step], [-step]]
            inputs = np.concatenate([embedded[rows], state[:, :n_active]], axis=2)
            preact = inputs @ self.cell_weights + self.cell_bias
            gates = _sigmoid(preact[..., :-hidden_size])
            candidate = np.tanh(preact[..., -hidden_size:])
            prev_cell = cell[:, :n_active]
            cell = (
                gates[..., :hidden_size] * candidate
                + gates[..., hidden_size:-hidden_size] * prev_cell
            )
            cell_tanh = np.tanh(cell)
            state = states[[[0], [1]], rows] = gates[..., -hidden_size:] * cell_tanh
            if tape is not None:
                tape.append(_Step(rows, inputs, prev_cell, gates, candidate, cell_tanh))
        return states

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        return (
            states[0] @ self.readout[0]
            + states[1] @ self.readout[1]
            + self.readout_bias
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
