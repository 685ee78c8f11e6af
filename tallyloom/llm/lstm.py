"""A bidirectional LSTM that predicts a probability for each item in a sequence, trained with Adam.

Sequences are concatenated without padding. Timestep t advances all sequences longer than t, in both directions at once.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from tallyloom.llm.arrays import lengths_to_offsets

_BOTH_DIRECTIONS = np.arange(2)[:, None]
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _iter_timesteps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the item indices for the forward and backward directions at each timestep, longest sequences first."""
    order = np.argsort(-lengths, kind="stable")
    first = lengths_to_offsets(lengths)[order]
    last = lengths_to_offsets(lengths)[order + 1] - 1
    for step, n_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    ):
        yield np.stack([first[:n_active] + step, last[:n_active] - step])


class BidirectionalLSTM:
    """A tanh embedding layer, one LSTM per direction, and a logistic output layer over all three."""

    def __init__(
        self,
        n_features: int,
        hidden_size: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ):
        # Each direction's gate weights are concatenated in the order: input, forget, output, cell candidate.
        weights = {
            "embedding": rng.normal(0, 0.1, (n_features, hidden_size)),
            "gates": rng.normal(
                0, (2 * hidden_size) ** -0.5, (2, 2 * hidden_size, 4 * hidden_size)
            ),
            "gate_bias": np.tile(
                np.repeat([0.0, 1.0, 0.0, 0.0], hidden_size), (2, 1, 1)
            ),
            "output": rng.normal(0, 0.1, (3, hidden_size)),
            "output_bias": np.zeros(1),
        }
        self.weights = {name: values.astype(dtype) for name, values in weights.items()}

    def embed(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.weights["embedding"])

    def probabilities(self, embedded: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each embedded item, given its whole sequence."""
        return self._read_out(self._states(embedded, lengths))

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        return _sigmoid(
            np.einsum("dnw,dw->n", states, self.weights["output"])
            + self.weights["output_bias"]
        )

    def _states(
        self, embedded: np.ndarray, lengths: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return each item's forward state, backward state and embedding.

        If ``tape`` is given, the activations needed for backpropagation are appended to it.
        """
        states = np.stack([embedded] * 3)
        hidden = cell = np.zeros((2, len(lengths), embedded.shape[1]), embedded.dtype)
        for indices in _iter_timesteps(lengths):
            inputs = np.concatenate(
                [embedded[indices], hidden[:, : indices.shape[1]]], axis=2
            )
            *gates, candidate = np.split(
                inputs @ self.weights["gates"] + self.weights["gate_bias"], 4, axis=2
            )
            (in_gate, forget_gate, out_gate), candidate, prev_cell = (
                map(_sigmoid, gates),
                np.tanh(candidate),
                cell[:, : indices.shape[1]],
            )
            cell = forget_gate * prev_cell + in_gate * candidate
            tanh_cell = np.tanh(cell)
            states[_BOTH_DIRECTIONS, indices] = hidden = out_gate * tanh_cell
            if tape is not None:
                tape.append(
                    (
                        indices,
                        inputs,
                        in_gate,
                        forget_gate,
                        out_gate,
                        candidate,
                        prev_cell,
                        tanh_cell,
                    )
                )
        return states

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute mean cross-entropy gradients by backpropagation through time. NaN labels contribute no gradient."""
        embedded = self.embed(features)
        tape = []
        weights = self.weights
        states = self._states(embedded, lengths, tape)
        errors = np.nan_to_num(self._read_out(states) - labels).astype(
            embedded.dtype
        ) / len(labels)
        d_states = errors[:, None] * weights["output"][:, None]
        d_gates = np.zeros_like(weights["gates"])
        d_gate_bias = np.zeros_like(weights["gate_bias"])
        d_hidden, d_cell = np.zeros(
            (2, 2, len(lengths), embedded.shape[1]), embedded.dtype
        )

        for (
            indices,
            inputs,
            in_gate,
            forget_gate,
            out_gate,
            candidate,
            prev_cell,
            tanh_cell,
        ) in reversed(tape):
            n_active = indices.shape[1]
            d_hidden_total = (
                d_states[_BOTH_DIRECTIONS, indices] + d_hidden[:, :n_active]
            )
            d_cell_total = (
                d_hidden_total * out_gate * (1 - tanh_cell**2) + d_cell[:, :n_active]
            )
            d_in = d_cell_total * candidate * in_gate * (1 - in_gate)
            d_forget = d_cell_total * prev_cell * forget_gate * (1 - forget_gate)
            d_out = d_hidden_total * tanh_cell * out_gate * (1 - out_gate)
            d_candidate = d_cell_total * in_gate * (1 - candidate**2)
            d_preact = np.concatenate([d_in, d_forget, d_out, d_candidate], axis=2)
            d_gates += inputs.mT @ d_preact
            d_gate_bias += d_preact.sum(axis=1, keepdims=True)
            # This step's state gradient is no longer needed, so reuse its slot for the embedding gradient.
            d_states[_BOTH_DIRECTIONS, indices], d_hidden[:, :n_active] = np.split(
                d_preact @ weights["gates"].mT, 2, axis=2
            )
            d_cell[:, :n_active] = d_cell_total * forget_gate

        return {
            "embedding": features.T @ (d_states.sum(axis=0) * (1 - embedded**2)),
            "gates": d_gates,
            "gate_bias": d_gate_bias,
            "output": errors @ states,
            "output_bias": errors.sum(keepdims=True),
        }

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, ...]],
        learning_rates: Iterable[float],
        weight_decay: float,
    ) -> None:
        """Take one Adam step per learning rate, each on a batch of features, lengths and labels."""
        first_moments, second_moments = (
            {name: np.zeros_like(param) for name, param in self.weights.items()}
            for _ in range(2)
        )
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
            for name, gradient in self.gradients(*batch).items():
                first_moments[name] += (1 - _MOMENTUM) * (
                    gradient - first_moments[name]
                )
                second_moments[name] += (1 - _SQUARE_MOMENTUM) * (
                    gradient**2 - second_moments[name]
                )
                rms = (
                    np.sqrt(second_moments[name] / (1 - _SQUARE_MOMENTUM**step)) + 1e-6
                )
                update = first_moments[name] / (1 - _MOMENTUM**step) / rms
                self.weights[name] -= lr * (update + weight_decay * self.weights[name])
