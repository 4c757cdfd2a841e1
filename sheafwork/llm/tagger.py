"""A character-level bidirectional LSTM-CRF (Lample et al., 2016), implemented in NumPy.

As in that paper, the input and forget gates are coupled, which keeps the cell state within [-1, 1]
for any window length. Arrays are time-major with the batch axis last, so each time step of both
directions is one matrix product over all windows. Tag 0 marks a character outside any span.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_OTHER_LETTER, _OTHER, PADDING = 128, 129, 130


def encode_symbols(text: str) -> np.ndarray:
    """Encode each code point as a symbol id: ASCII keeps its value, and the rest maps to "letter" or "other"."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    symbols = code_points.astype(np.uint8)
    non_ascii = np.flatnonzero(code_points > 127)
    symbols[non_ascii] = np.where(
        np.char.isalpha(code_points[non_ascii].view("U1")), _OTHER_LETTER, _OTHER
    )
    return symbols


@dataclass
class Tagger:
    """BiLSTM-CRF weights. ``gates`` maps (hidden state, embedding, bias) to (forget gate, output gate, candidate)."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, num_tags: int, hidden_size: int, features: int, rng: np.random.Generator
    ) -> Tagger:
        """Initialize random weights, with forget gate biases spread out to cover different time scales."""
        gates = rng.normal(
            0,
            0.8 / np.sqrt(hidden_size + features),
            (2, 3 * hidden_size, hidden_size + features + 1),
        )
        gates[:, :hidden_size, -1] = np.linspace(-0.5, 1.5, hidden_size)
        weights = (
            rng.normal(0, 0.3, (features, PADDING + 1)),
            gates,
            rng.normal(0, 0.3, (2, num_tags, hidden_size)),
        )
        return cls(
            *(
                array.astype(np.float32)
                for array in (*weights, np.zeros((num_tags, num_tags)))
            )
        )

    def emissions(self, windows: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return the score of each tag at each window position; ``tape`` records activations for backpropagation."""
        (seq_len, batch_size), (_, num_tags, hidden_size) = (
            windows.shape,
            self.output.shape,
        )
        inputs = np.ones((2, self.gates.shape[2], batch_size), self.gates.dtype)
        state = inputs[:, :hidden_size]
        cell = np.zeros((2, hidden_size, batch_size), self.gates.dtype)
        state[:] = 0
        scores = np.empty((seq_len, 2, num_tags, batch_size), self.gates.dtype)
        for step in range(seq_len):
            self.embedding.take(
                windows[step], axis=1, out=inputs[0, hidden_size:-1], mode="clip"
            )
            self.embedding.take(
                windows[-1 - step], axis=1, out=inputs[1, hidden_size:-1], mode="clip"
            )
            gates = _isru(self.gates @ inputs)
            forget_output_gates = gates[:, : 2 * hidden_size]
            forget_output_gates *= 0.5
            forget_output_gates += 0.5
            cell_diff = cell - gates[:, 2 * hidden_size :]
            np.multiply(cell_diff, gates[:, :hidden_size], out=cell)
            cell += gates[:, 2 * hidden_size :]
            cell_act = _isru(cell)
            if tape is not None:
                tape.append((inputs.copy(), gates, cell_diff, cell_act))
            np.multiply(gates[:, hidden_size : 2 * hidden_size], cell_act, out=state)
            np.matmul(self.output, state, out=scores[step])
        return scores[:, 0] + scores[::-1, 1]

    def fresh_entries(self, num_windows: int) -> np.ndarray:
        """Return the initial tag scores for ``num_windows`` windows that each start from tag 0."""
        initial_scores = np.zeros(
            (len(self.transitions), num_windows), self.transitions.dtype
        )
        initial_scores[1:] = -np.inf
        return initial_scores

    def finds_spans(
        self,
        emissions: np.ndarray,
        initial_scores: np.ndarray | None = None,
        has_next: np.ndarray | bool = False,
    ) -> np.ndarray:
        """Flag the windows whose best path, exiting to tag 0, has a nonzero tag (Viterbi without backtracking).

        Where ``has_next`` marks a sequence as continuing, the window's final scores are written to the next
        column of ``initial_scores``. The next window is then rescored from them until the scores stop changing.
        """
        trellis = self._best_scores(emissions, initial_scores)
        pending = np.flatnonzero(has_next)
        while len(pending):
            initial_scores[:, pending + 1] = trellis[-1][:, pending]
            pending = pending[pending + 1 < len(has_next)] + 1
            scores = initial_scores[:, pending]
            for stored_scores, emission in zip(trellis, emissions):
                scores = self._advanced(scores, emission[:, pending])
                changed = (scores != stored_scores[:, pending]).any(axis=0)
                pending = pending[changed]
                scores = scores[:, changed]
                if not len(pending):
                    break
                stored_scores[:, pending] = scores
            pending = pending[has_next[pending]]
        return (trellis.max(axis=0) + self.transitions[:, :1]).argmax(axis=0) > 0

    def best_paths(
        self,
        emissions: np.ndarray,
        initial_scores: np.ndarray | None = None,
        next_tag: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Viterbi-decode each window's tags, given its ``initial_scores`` and the ``next_tag`` after it (default 0)."""
        trellis = self._best_scores(emissions, initial_scores)
        paths = np.full((len(emissions) + 1, emissions.shape[2]), next_tag, np.int64)
        for step in reversed(range(len(emissions))):
            paths[step] = (trellis[step] + self.transitions[:, paths[step + 1]]).argmax(
                axis=0
            )
        return paths[:-1]

    def _best_scores(
        self, emissions: np.ndarray, initial_scores: np.ndarray | None
    ) -> np.ndarray:
        """Return the Viterbi score of each tag at each position, relative to the score of tag 0."""
        trellis = np.empty_like(emissions)
        num_windows = emissions.shape[2]
        scores = (
            self.fresh_entries(num_windows)
            if initial_scores is None
            else initial_scores[:, :num_windows]
        )
        for step, emission in enumerate(emissions):
            trellis[step] = scores = self._advanced(scores, emission)
        return trellis

    def _advanced(self, scores: np.ndarray, emission: np.ndarray) -> np.ndarray:
        scores = (scores[:, None] + self.transitions[:, :, None]).max(axis=0) + emission
        return scores - scores[0]

    def loss_and_gradients(
        self, windows: np.ndarray, tags: np.ndarray
    ) -> tuple[float, Tagger]:
        """Return the mean negative log-likelihood of the windows' tags and its gradient for every weight."""
        tape, hidden_size = [], self.output.shape[2]
        loss, d_emissions, d_transitions = _crf_loss(
            self.emissions(windows, tape), self.transitions, tags
        )
        d_scores = np.stack([d_emissions, d_emissions[::-1]], axis=1)
        inputs, gates, cell_diff, cell_act = map(np.stack, zip(*tape))
        forget, out, candidate = np.split(gates, 3, axis=2)

        d_states = self.output.mT @ d_scores
        d_state_d_cell = out * _isru_derivative(cell_act)
        d_forget = cell_diff * _isru_derivative(2 * forget - 1) / 2
        d_out = cell_act * _isru_derivative(2 * out - 1) / 2
        d_gates = np.concatenate(
            [d_forget, d_out, (1 - forget) * _isru_derivative(candidate)], axis=2
        )
        d_state = 0
        d_cell = 0
        recurrent_weights = np.ascontiguousarray(self.gates[:, :, :hidden_size].mT)
        for step in reversed(range(len(windows))):
            d_state = d_state + d_states[step]
            d_cell = d_cell + d_state * d_state_d_cell[step]
            d_gates[step] *= np.concatenate([d_cell, d_state, d_cell], axis=1)
            d_state = recurrent_weights @ d_gates[step]
            d_cell = d_cell * forget[step]

        d_inputs = np.ascontiguousarray(self.gates[:, :, hidden_size:-1].mT) @ d_gates
        d_features = (d_inputs[:, 0] + d_inputs[::-1, 1]).transpose(1, 0, 2)
        d_embedding = np.stack(
            [
                np.bincount(windows.ravel(), feature.ravel(), PADDING + 1)
                for feature in d_features
            ]
        )
        d_output = (d_scores @ (out * cell_act).mT).sum(axis=0)
        return loss, Tagger(
            d_embedding, (d_gates @ inputs.mT).sum(axis=0), d_output, d_transitions
        )

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Run one Adam step per batch of windows and tags, clipping the global gradient norm to 1."""
        weights = list(vars(self).values())
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
            gradients = vars(self.loss_and_gradients(*batch)[1]).values()
            norm = max(
                1.0, np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
            )
            for weight, gradient, first_moment, second_moment in zip(
                weights, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient / norm - first_moment)
                second_moment += 0.01 * ((gradient / norm) ** 2 - second_moment)
                weight -= (
                    lr
                    * first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
                )


def _isru(values: np.ndarray) -> np.ndarray:
    """Apply ISRU, ``x / sqrt(1 + x * x)``, which has tanh's range but is several times cheaper on some processors."""
    scale = values * values
    scale += 1
    return np.divide(values, np.sqrt(scale, out=scale), out=scale)


def _isru_derivative(activation: np.ndarray) -> np.ndarray:
    """Compute the derivative of :func:`_isru` from its output."""
    complement = np.maximum(1 - activation * activation, 0)
    return complement * np.sqrt(complement)


def _crf_loss(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its emission and transition gradients with the forward-backward algorithm."""
    seq_len, num_tags, batch_size = emissions.shape
    shifted = emissions - emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(shifted, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scales = np.empty((seq_len, 1, batch_size))
    for step in range(seq_len):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    exp_emissions /= scales
    for step in reversed(range(seq_len - 1)):
        backward[step] = exp_transitions @ (
            exp_emissions[step + 1] * backward[step + 1]
        )

    one_hot = tags[:, None] == np.arange(num_tags)[:, None]
    observed = np.bincount(
        (tags[:-1] * num_tags + tags[1:]).ravel(), minlength=num_tags * num_tags
    ).reshape(num_tags, num_tags)
    expected = (forward[:-1] @ (exp_emissions * backward)[1:].mT).sum(
        axis=0
    ) * exp_transitions
    loss = (
        np.log(scales).sum() - shifted[one_hot].sum() - (observed * transitions).sum()
    )
    return (
        loss / batch_size,
        ((forward * backward - one_hot) / batch_size).astype(emissions.dtype),
        (expected - observed) / batch_size,
    )
