"""A NumPy GRU language model with a class-factored softmax.

A symbol's probability is P(class) * P(symbol | class), so each step scores only the classes and
one class's members instead of the whole vocabulary. Sequences are processed in batches, one window
of time steps at a time. The hidden state carries over between windows, while gradients are
truncated at window boundaries (truncated backpropagation through time).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from coinstrata.llm.arrays import to_offsets

# End-of-sequence marker. As an input, it resets the hidden state to zero for the next sequence.
END_SYMBOL = 0

_MAX_PARALLEL_SEQUENCES = 512
_MIN_UPDATES = 128
_SCORING_BATCH_SIZE = 8192
_MOMENTUM, _SMOOTHING = 0.9, 0.99

# This scaling gives the cubic Taylor polynomial of exp(logit / 64) a leading coefficient of 1.
_CUBE_ROOT_OF_6 = math.cbrt(6)
_LOGIT_SCALE = 1 / (64 * _CUBE_ROOT_OF_6)


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. Symbol ``s`` is member ``s % members`` of class ``s // members``."""

    hidden: int = 16
    classes: int = 32
    members: int = 32
    window: int = 16

    @property
    def symbols(self) -> int:
        return self.classes * self.members

    @property
    def layout(self) -> list[tuple[int, ...]]:
        """The shapes of the weight tensors. An extra column beyond ``hidden`` holds the bias."""
        return [
            (self.symbols, self.hidden),
            (3 * self.hidden, self.hidden),
            (3 * self.hidden, self.hidden + 1),
            (self.classes, self.hidden + 1),
            (self.classes, self.members, self.hidden + 1),
        ]


def _softmax_numerators(scaled_logits: np.ndarray) -> np.ndarray:
    """Approximate column-wise softmax numerators from logits multiplied by ``_LOGIT_SCALE``.

    A cubic and six squarings are several times faster than a non-vectorised ``np.exp``.
    The result is positive, so each column normalizes to a valid distribution despite rounding.
    """
    if (
        scaled_logits.max() > 12 * _LOGIT_SCALE
        or scaled_logits.min() < -64 * _LOGIT_SCALE
    ):
        scaled_logits = np.maximum(
            scaled_logits - scaled_logits.max(axis=0), -64 * _LOGIT_SCALE
        )
    exps = scaled_logits + _CUBE_ROOT_OF_6**2 / 2
    for coefficient in (_CUBE_ROOT_OF_6, 1):
        exps *= scaled_logits
        exps += coefficient
    for _ in range(6):
        exps *= exps
    return exps


class GruNetwork:
    """GRU forward and backward passes, with parameters stored as views of one flat vector."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self.shape, self.weights = shape, weights
        split_indices = np.cumsum([math.prod(dims) for dims in shape.layout])[:-1]
        tensors = map(np.reshape, np.split(weights, split_indices), shape.layout)
        (
            self.embeddings,
            self.from_input,
            self.from_state,
            self.to_class,
            self.to_member,
        ) = tensors

    @classmethod
    def from_counts(cls, shape: NetworkShape, counts: np.ndarray) -> GruNetwork:
        """Create an untrained network that predicts the unigram distribution of ``counts``."""
        n_weights = sum(math.prod(dims) for dims in shape.layout)
        initial_weights = np.random.default_rng(0).normal(
            0, 0.5 / math.sqrt(shape.hidden), n_weights
        )
        network = cls(shape, initial_weights.astype(np.float32))
        # Initialize the update gate biases for memory timescales from one step to about twenty.
        network.from_state[: shape.hidden, -1] = np.linspace(-0.5, 1.5, shape.hidden)
        counts = counts.reshape(shape.classes, shape.members) + 1e-6
        network.to_class[:], network.to_member[:] = 0, 0
        network.to_class[:, -1] = np.log(counts.sum(axis=1) / counts.sum())
        network.to_member[:, :, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network

    def _recur(
        self, inputs: np.ndarray, state: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Run the GRU over ``inputs`` (steps, batch), updating ``state`` (hidden, batch) in place.

        Returns one row per input: the resulting hidden state, followed by a 1 for the bias term.
        """
        n_hidden, (n_steps, batch_size) = self.shape.hidden, inputs.shape
        outputs = np.ones((n_steps, batch_size, n_hidden + 1), state.dtype)
        prev_states = np.ones((n_steps, n_hidden + 1, batch_size), state.dtype)
        state_mask = (inputs != END_SYMBOL).astype(state.dtype)
        embedded = self.embeddings.take(inputs, axis=0)
        # Create the constants once so NumPy does not convert Python scalars at every step.
        one = np.array(1, state.dtype)
        half = np.array(0.5, state.dtype)
        for step, (prev_state, gates) in enumerate(
            zip(prev_states, self.from_input @ embedded.mT)
        ):
            masked_state = np.multiply(
                state, state_mask[step], out=prev_state[:n_hidden]
            )
            recurrent = self.from_state @ prev_state
            sigmoid_gates = gates[: 2 * n_hidden]
            candidate = gates[2 * n_hidden :]
            hidden_proj = recurrent[2 * n_hidden :]
            sigmoid_gates += recurrent[: 2 * n_hidden]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += one
            sigmoid_gates *= half
            update = sigmoid_gates[:n_hidden]
            reset = sigmoid_gates[n_hidden:]
            candidate += reset * hidden_proj
            np.tanh(candidate, out=candidate)
            state_diff = masked_state - candidate
            np.add(candidate, update * state_diff, out=state)
            outputs[step, :, :n_hidden] = state.T
            if tape is not None:
                tape.append(
                    (
                        embedded[step],
                        state_mask[step],
                        prev_state,
                        gates,
                        hidden_proj,
                        state_diff,
                    )
                )
        return outputs.reshape(-1, n_hidden + 1)

    def _predict(self, outputs: np.ndarray, targets: np.ndarray):
        """Compute the class and member softmaxes, sorting rows so each class needs one matmul.

        Each softmax is returned as its numerators, the targets' flat indices and its denominators.
        """
        classes, members = np.divmod(targets, self.shape.members)
        order = np.argsort(classes, kind="stable")
        outputs = outputs.take(order, axis=0)
        spans = enumerate(pairwise(to_offsets(np.bincount(classes)).tolist()))
        spans = [
            (class_id, slice(*span)) for class_id, span in spans if span[0] < span[1]
        ]
        member_logits = np.empty((self.shape.members, len(order)), outputs.dtype)
        class_weights = _LOGIT_SCALE * self.to_class
        member_weights = _LOGIT_SCALE * self.to_member
        for class_id, span in spans:
            np.matmul(
                member_weights[class_id], outputs[span].T, out=member_logits[:, span]
            )
        target_rows = np.stack([classes[order], members[order]]).astype(np.intp)
        target_indices = target_rows * len(order) + np.arange(len(order))
        factors = zip(
            map(_softmax_numerators, (class_weights @ outputs.T, member_logits)),
            target_indices,
        )
        return (
            order,
            outputs,
            spans,
            [(exps, indices, exps.sum(axis=0)) for exps, indices in factors],
        )

    def _log_probabilities(
        self, outputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        order, _, _, factors = self._predict(outputs, targets)
        class_probs, member_probs = (
            exps.take(indices) / total for exps, indices, total in factors
        )
        log_probs = np.empty(len(order))
        log_probs[order] = np.log(class_probs.astype(float) * member_probs)
        return log_probs

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> np.ndarray:
        """Compute one window's negative log-likelihood gradient, updating ``state`` in place."""
        n_hidden, tape = self.shape.hidden, []
        grads = GruNetwork(self.shape, np.zeros_like(self.weights))
        outputs = self._recur(inputs, state, tape)
        order, outputs, spans, factors = self._predict(outputs, targets.ravel())
        for exps, indices, total in factors:
            exps *= 1 / total
            exps.ravel()[indices] -= 1
        class_errors, member_errors = (exps for exps, _, _ in factors)

        grads.to_class[:] = class_errors @ outputs
        d_output = class_errors.T @ self.to_class[:, :n_hidden]
        for class_id, span in spans:
            grads.to_member[class_id] = member_errors[:, span] @ outputs[span]
            d_output[span] += (
                member_errors[:, span].T @ self.to_member[class_id, :, :n_hidden]
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        d_output = d_output.take(inverse_order, axis=0).reshape(*inputs.shape, n_hidden)

        d_state = np.zeros_like(state)
        d_embedded = np.empty((n_hidden, *inputs.shape))
        for step in reversed(range(len(tape))):
            embedded, state_mask, prev_state, gates, hidden_proj, state_diff = tape[
                step
            ]
            update, reset, candidate = gates.reshape(3, n_hidden, -1)
            d_gates = np.empty_like(gates)
            d_update, d_reset, d_candidate = d_gates.reshape(3, n_hidden, -1)
            d_state += d_output[step].T
            d_carry = d_state * update
            d_activation = d_state - d_carry
            np.subtract(
                d_activation, d_activation * candidate * candidate, out=d_candidate
            )
            d_hidden_proj = d_candidate * reset
            np.multiply(d_activation * state_diff, update + update, out=d_update)
            np.multiply(
                (d_candidate - d_hidden_proj) * hidden_proj, reset + reset, out=d_reset
            )
            grads.from_input += d_gates @ embedded
            d_embedded[:, step] = self.from_input.T @ d_gates
            d_candidate[:] = d_hidden_proj
            grads.from_state += d_gates @ prev_state.T
            d_state = (d_carry + self.from_state[:, :n_hidden].T @ d_gates) * state_mask
        symbols = inputs.ravel().astype(np.intp)
        for unit, values in enumerate(d_embedded.reshape(n_hidden, -1)):
            grads.embeddings[:, unit] = np.bincount(symbols, values, self.shape.symbols)
        return grads.weights

    def train(self, symbols: np.ndarray, rate: float) -> None:
        """Train for one epoch on concatenated sequences, using Adam and truncated backpropagation.

        The learning rate decays linearly from ``rate`` to zero. The last stream in the batch is
        padded by wrapping around to the start of the data.
        """
        window = self.shape.window
        batch_size = min(
            _MAX_PARALLEL_SEQUENCES, max(1, len(symbols) // (window * _MIN_UPDATES))
        )
        n_steps = math.ceil(len(symbols) / batch_size)
        inputs = np.resize(np.roll(symbols, 1), (batch_size, n_steps)).T.copy()
        targets = np.resize(symbols, (batch_size, n_steps)).T.copy()
        state = np.zeros((self.shape.hidden, batch_size), self.weights.dtype)
        exp_avg = np.zeros_like(self.weights)
        exp_avg_sq = np.zeros_like(self.weights)
        for iteration, start in enumerate(range(0, n_steps, window), 1):
            span = slice(start, start + window)
            gradient = self.gradient(inputs[span], targets[span], state)
            exp_avg += (1 - _MOMENTUM) * (gradient - exp_avg)
            exp_avg_sq += (1 - _SMOOTHING) * (gradient * gradient - exp_avg_sq)
            bias_correction = math.sqrt(1 - _SMOOTHING**iteration) / (
                1 - _MOMENTUM**iteration
            )
            self.weights -= (
                rate
                * (1 - start / n_steps)
                * bias_correction
                * exp_avg
                / np.sqrt(exp_avg_sq + 1e-6)
            )

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each sequence, without truncating long ones."""
        lengths = np.diff(offsets)
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(lengths), _MAX_PARALLEL_SEQUENCES):
            active = longest_first[batch_start : batch_start + _MAX_PARALLEL_SEQUENCES]
            start_step = 0
            state = np.zeros((self.shape.hidden, len(active)), self.weights.dtype)
            while len(active := active[lengths[active] > start_step]):
                end_step = min(
                    start_step + _SCORING_BATCH_SIZE // len(active), lengths[active[0]]
                )
                steps = np.arange(start_step, end_step)[:, None]
                valid_mask = steps < lengths[active]
                positions = offsets[active] + steps
                inputs = np.where(
                    steps > 0, symbols.take(positions - 1, mode="clip"), END_SYMBOL
                )
                state = state[:, : len(active)].copy()
                outputs = self._recur(inputs, state)
                log_probs = self._log_probabilities(
                    outputs, symbols.take(positions.ravel(), mode="clip")
                )
                totals[active] += log_probs.reshape(valid_mask.shape).sum(
                    axis=0, where=valid_mask
                )
                start_step = end_step
        return totals
