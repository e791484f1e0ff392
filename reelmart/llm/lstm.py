"""A bidirectional LSTM in numpy for binary sequence labelling.

Variable-length sequences are packed without padding. They are sorted by descending length, so the
sequences active at each timestep are a prefix of those active at the previous one. Both directions
are computed in the same vectorised calls.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from reelmart.llm.arrays import bounds_of, ragged_indices

# Adam's decay rates for the first and second moments of the gradient.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
_WEIGHT_DECAY = 0.05


@dataclass
class SequenceLabeller:
    """A ReLU input layer, forward and backward LSTMs, and a logistic output over all three."""

    embedding: np.ndarray
    gate_inputs: np.ndarray
    gate_feedback: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(
        cls, input_dim: int, embed_dim: int = 48, hidden_dim: int = 24, seed: int = 0
    ):
        """Initialise a model with random weights and a forget gate bias of 1."""
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.standard_normal(shape, np.float32) / shape[-2] ** 0.5

        bias = np.zeros((2, 1, 4 * hidden_dim), np.float32)
        bias[..., hidden_dim : 2 * hidden_dim] = 1
        gates = init_weights(2, embed_dim, 4 * hidden_dim), init_weights(
            2, hidden_dim, 4 * hidden_dim
        )
        return cls(
            init_weights(input_dim, embed_dim),
            *gates,
            bias,
            init_weights(embed_dim + 2 * hidden_dim, 1).ravel()
        )

    def logits(self, vectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the positive-class logit for each row of `vectors`, given its whole sequence."""
        return _ForwardPass(self, vectors, bounds).logits

    def gradients(
        self, vectors: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> list:
        """Return the gradient of the mean cross-entropy for each weight array, in field order."""
        forward = _ForwardPass(self, vectors, bounds)
        return forward.backward((_sigmoid(forward.logits) - labels) / len(labels))

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        steps: int,
        batch_size: int = 24,
        learning_rate: float = 0.015,
        seed: int = 0,
    ) -> None:
        """Train on (vectors, labels) sequences using AdamW with linear learning rate decay."""
        rng, params = np.random.default_rng(seed), list(vars(self).values())
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(examples), size=batch_size)
            vectors, labels = zip(*(examples[index] for index in batch_indices))
            bounds = bounds_of(list(map(len, labels)))
            gradients = self.gradients(
                np.vstack(vectors), bounds, np.concatenate(labels)
            )
            step_size = learning_rate * (1 - step / (steps + 1))
            bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
            for param, m, v, gradient in zip(
                params, first_moments, second_moments, gradients
            ):
                m += (1 - _MEAN_DECAY) * (gradient - m)
                v += (1 - _SQUARE_DECAY) * (gradient**2 - v)
                param -= step_size * (
                    bias_correction * m / (np.sqrt(v) + 1e-7) + _WEIGHT_DECAY * param
                )


class _ForwardPass:
    """A forward pass over one batch that caches activations for backpropagation through time.

    Recurrent arrays are indexed by direction, then by row in timestep order. `order` maps these
    packed positions to input rows.
    """

    def __init__(
        self, model: SequenceLabeller, vectors: np.ndarray, bounds: np.ndarray
    ):
        lengths = np.diff(bounds)
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step, rank = ragged_indices(batch_sizes)
        sequence_ids = longest_first[rank]
        step_bounds = bounds_of(batch_sizes).tolist()
        self.order = np.stack(
            [bounds[sequence_ids] + step, bounds[sequence_ids + 1] - 1 - step]
        )
        self.steps = list(map(slice, step_bounds, step_bounds[1:]))

        self.model, self.vectors = model, vectors
        self.embedded = np.maximum(vectors @ model.embedding, 0)
        self.gates = self.embedded[self.order] @ model.gate_inputs + model.gate_bias
        hidden_dim = model.gate_feedback.shape[1]
        self.cells, self.outputs = np.zeros(
            (2, 2, len(vectors), hidden_dim), vectors.dtype
        )
        cell, hidden = np.zeros((2, 2, len(lengths), hidden_dim), vectors.dtype)
        for rows in self.steps:
            gates = self.gates[:, rows]
            batch_size = rows.stop - rows.start
            gates[:] = _sigmoid(gates + hidden[:, :batch_size] @ model.gate_feedback)
            in_gate, forget_gate, out_gate, candidate = _split_gates(gates)
            self.cells[:, rows] = cell = forget_gate * cell[
                :, :batch_size
            ] + in_gate * (2 * candidate - 1)
            self.outputs[:, rows] = hidden = out_gate * np.tanh(cell)

        unpacked_outputs = np.empty_like(self.outputs)
        unpacked_outputs[[[0], [1]], self.order] = self.outputs
        self.summary = np.hstack([self.embedded, *unpacked_outputs])
        self.logits = self.summary @ model.output

    def backward(self, d_logits: np.ndarray) -> list[np.ndarray]:
        """Backpropagate the logit gradients and return the weight gradients."""
        model = self.model
        embed_dim = self.embedded.shape[1]
        d_outputs = d_logits[self.order][..., None] * model.output[embed_dim:].reshape(
            2, 1, -1
        )
        d_cells, prev_outputs = np.zeros((2, *self.cells.shape), self.cells.dtype)
        d_gates = self.gates * (1 - self.gates)
        tanh_cells = np.tanh(self.cells)
        for prev_step, rows in zip([*self.steps[-2::-1], None], self.steps[::-1]):
            in_gate, forget_gate, out_gate, candidate = _split_gates(
                self.gates[:, rows]
            )
            d_hidden = d_outputs[:, rows]
            d_cell = d_cells[:, rows] + d_hidden * out_gate * (
                1 - tanh_cells[:, rows] ** 2
            )
            prev_rows = prev_step and slice(
                prev_step.start, prev_step.start + rows.stop - rows.start
            )
            prev_cell = self.cells[:, prev_rows] if prev_rows else 0
            d_in_gate = d_cell * (2 * candidate - 1)
            d_out_gate = d_hidden * tanh_cells[:, rows]
            d_gates[:, rows] *= np.dstack(
                [d_in_gate, d_cell * prev_cell, d_out_gate, 2 * d_cell * in_gate]
            )
            if prev_rows:
                prev_outputs[:, rows], d_cells[:, prev_rows] = (
                    self.outputs[:, prev_rows],
                    d_cell * forget_gate,
                )
                d_outputs[:, prev_rows] += d_gates[:, rows] @ model.gate_feedback.mT

        d_embedded = np.outer(d_logits, model.output[:embed_dim])
        for input_rows, d_inputs in zip(self.order, d_gates @ model.gate_inputs.mT):
            d_embedded[input_rows] += d_inputs
        return [
            self.vectors.T @ (d_embedded * (self.embedded > 0)),
            self.embedded[self.order].mT @ d_gates,
            prev_outputs.mT @ d_gates,
            d_gates.sum(axis=1, keepdims=True),
            self.summary.T @ d_logits,
        ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    hidden_dim = gates.shape[-1] // 4
    return [
        gates[..., start : start + hidden_dim]
        for start in range(0, 4 * hidden_dim, hidden_dim)
    ]
