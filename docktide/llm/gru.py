"""A gated recurrent unit (GRU) network with a class-factored softmax, for batches of encoded texts.

The architecture follows Cho et al. (2014). The output is factored as in Mikolov et al. (2011), into
the class of the next symbol and the symbol within its class. Text is split into parallel streams;
arrays have shape (time, feature, stream), so that every gate is one contiguous block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import prod

import numpy as np

from docktide.llm import ragged

# Approximate number of tokens per window, chosen so that its arrays fit in the CPU cache.
_WINDOW_TOKENS = 8192
# Limit the number of streams so that a batch yields at least this many updates.
_MIN_WINDOWS = 64


@dataclass(frozen=True)
class SequenceWindow:
    """A time slice of all streams. `carried` is 0 at a text's start; `real` is False on padding."""

    places: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    carried: np.ndarray
    real: np.ndarray


class GRUNetwork:
    """The network architecture. Parameters are one flat array, which `parts` splits into matrices.

    Symbol ids are contiguous within a class, and `class_sizes` gives the number in each class.
    """

    def __init__(self, class_sizes: np.ndarray, hidden: int):
        self.hidden = hidden
        self._bounds = ragged.lengths_to_offsets(class_sizes)
        self._class_of = ragged.row_indices(self._bounds).astype(np.int16)
        self.symbols = len(self._class_of)
        self._shapes = {
            # The last row is the beginning-of-sequence embedding.
            "embedding": (self.symbols + 1, hidden),
            # Rows for the update gate, the reset gate and the candidate state.
            "input": (3 * hidden, hidden),
            "recurrent": (3 * hidden, hidden),
            "gate_bias": (3 * hidden, 1),
            "class": (len(class_sizes), hidden),
            "class_bias": (len(class_sizes), 1),
            "symbol": (self.symbols, hidden),
            "symbol_bias": (self.symbols, 1),
        }

    def parts(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Return named matrix views into a flat array of parameters or gradients."""
        ends = np.cumsum([prod(shape) for shape in self._shapes.values()])
        views = zip(self._shapes.items(), np.split(flat, ends))
        return {name: view.reshape(shape) for (name, shape), view in views}

    def initial(self, unigram_probs: np.ndarray, seed: int) -> np.ndarray:
        """Return initial parameters that predict `unigram_probs` regardless of context."""
        params = np.zeros(sum(map(prod, self._shapes.values())), np.float32)
        weights = self.parts(params)
        rng = np.random.default_rng(seed)
        weights["embedding"][:] = rng.normal(0, 0.5, weights["embedding"].shape)
        for name in ("input", "recurrent"):
            weights[name][:] = rng.normal(
                0, 0.5 / self.hidden**0.5, weights[name].shape
            )
        weights["class_bias"][:, 0] = np.log(
            ragged.row_sums(unigram_probs, self._bounds, np.float64)
        )
        weights["symbol_bias"][:, 0] = np.log(unigram_probs)
        # Spread the update gate biases so that memory spans range from one word to about a hundred.
        weights["gate_bias"][: self.hidden, 0] = np.linspace(-1, 2.3, self.hidden)
        return params

    def log_probabilities(
        self,
        params: np.ndarray,
        symbols: np.ndarray,
        offsets: np.ndarray,
        n_streams: int = 512,
    ) -> np.ndarray:
        """Return each symbol's natural log probability, given all preceding symbols in its text.

        Each stream holds whole texts, and its hidden state is carried across windows.
        """
        even_splits = np.linspace(0, len(symbols), n_streams + 1)
        splits = np.unique(offsets[np.searchsorted(offsets, even_splits)])
        weights = self.parts(params)
        log_probs = np.empty(len(symbols), params.dtype)
        state = np.zeros((self.hidden, len(splits) - 1), params.dtype)
        for window in self.windows(symbols, offsets, splits):
            states, _ = self._forward(weights, window, state[:, : window.real.shape[1]])
            window_log_probs = self._output(weights, window, states)
            log_probs[window.places[window.real]] = window_log_probs[
                window.real.ravel()
            ]
            state = states[-1]
        return log_probs

    def gradient(
        self, params: np.ndarray, window: SequenceWindow, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean loss gradient, truncated at the window's start, and the final state."""
        gradient = np.zeros_like(params)
        weights = self.parts(params)
        grads = self.parts(gradient)
        states, cache = self._forward(weights, window, state[:, : window.real.shape[1]])
        state_grads = np.empty_like(states)
        self._output(weights, window, states, grads, state_grads)
        self._backward(weights, window, cache, state_grads, grads)
        return gradient / int(window.real.sum()), states[-1]

    def windows(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        splits: np.ndarray,
        steps: int | None = None,
    ) -> Iterator[SequenceWindow]:
        """Yield windows over the streams delimited by `splits`.

        Streams are sorted longest first, so that exhausted ones can be sliced off the end.
        """
        inputs = np.roll(symbols, 1)
        inputs[offsets[:-1]] = self.symbols
        order = np.argsort(-np.diff(splits), kind="stable")
        starts = splits[:-1][order]
        ends = splits[1:][order]
        while n_streams := np.count_nonzero(starts < ends):
            starts = starts[:n_streams]
            ends = ends[:n_streams]
            length = min(steps or -(-_WINDOW_TOKENS // n_streams), ends[0] - starts[0])
            positions = starts + np.arange(length)[:, None]
            input_ids = inputs.take(positions, mode="clip")
            target_ids = symbols.take(positions, mode="clip")
            carry_mask = (input_ids != self.symbols).astype(np.float32)
            yield SequenceWindow(
                positions, input_ids, target_ids, carry_mask, positions < ends
            )
            starts = starts + length

    def _forward(
        self, weights: dict, window: SequenceWindow, state: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        size = self.hidden
        recurrent = weights["recurrent"]
        embedded = weights["embedding"].take(window.inputs, axis=0)
        gates = weights["input"] @ embedded.transpose(0, 2, 1)
        gates += weights["gate_bias"]
        hidden_projs = np.empty_like(gates)
        prev_states, states = np.empty((2, len(gates), *state.shape), gates.dtype)

        for gate, hidden_proj, prev_state, next_state, carry_mask in zip(
            gates, hidden_projs, prev_states, states, window.carried
        ):
            np.multiply(state, carry_mask, out=prev_state)
            np.dot(recurrent, prev_state, out=hidden_proj)
            sigmoid_gates = gate[: 2 * size]
            candidate = gate[2 * size :]
            sigmoid_gates += hidden_proj[: 2 * size]
            # Compute sigmoid(2x) via tanh, which is faster.
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += sigmoid_gates[size:] * hidden_proj[2 * size :]
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=next_state)
            state *= sigmoid_gates[:size]
            state += candidate
        return states, (embedded, gates, hidden_projs, prev_states)

    def _backward(
        self,
        weights: dict,
        window: SequenceWindow,
        cache: tuple,
        state_grads: np.ndarray,
        grads: dict,
    ) -> None:
        """Backpropagate through time, overwriting cached gates and projections with gradients."""
        size = self.hidden
        recurrent = np.ascontiguousarray(weights["recurrent"].T)
        embedded, gates, hidden_projs, prev_states = cache
        next_step_grad = 0
        for step in reversed(range(len(gates))):
            gate = gates[step]
            hidden_proj = hidden_projs[step]
            update = gate[:size]
            reset = gate[size : 2 * size]
            candidate = gate[2 * size :]
            state_grad = state_grads[step] + next_step_grad
            carry_grad = state_grad * update
            candidate_grad = (state_grad - carry_grad) * (1 - candidate * candidate)
            proj_grad = candidate_grad * reset
            np.multiply(
                carry_grad, prev_states[step] - candidate, out=hidden_proj[:size]
            )
            np.multiply(
                proj_grad, hidden_proj[2 * size :], out=hidden_proj[size : 2 * size]
            )
            hidden_proj[: 2 * size] *= 2 - 2 * gate[: 2 * size]
            hidden_proj[2 * size :] = proj_grad
            gate[: 2 * size], gate[2 * size :] = hidden_proj[: 2 * size], candidate_grad
            next_step_grad = (carry_grad + recurrent @ hidden_proj) * window.carried[
                step
            ]

        grads["recurrent"][:] = (hidden_projs @ prev_states.transpose(0, 2, 1)).sum(
            axis=0
        )
        grads["input"][:] = (gates @ embedded).sum(axis=0)
        grads["gate_bias"][:, 0] = gates.sum(axis=0).sum(axis=1)
        inputs = window.inputs.ravel().astype(np.intp)
        embedded_grads = weights["input"].T @ gates
        for feature, column in enumerate(grads["embedding"].T):
            column[:] = np.bincount(
                inputs, embedded_grads[:, feature].ravel(), len(column)
            )

    def _output(
        self,
        weights: dict,
        window: SequenceWindow,
        states: np.ndarray,
        grads: dict | None = None,
        state_grads: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the targets' log probabilities, filling `grads` and `state_grads` if given."""
        token_states = np.ascontiguousarray(states.transpose(0, 2, 1)).reshape(
            -1, self.hidden
        )
        targets = window.targets.ravel()
        is_valid = window.real.ravel()
        classes = self._class_of[targets]
        # Sort non-padding tokens by class, so that each class's softmax reads a contiguous slice.
        order = np.flatnonzero(is_valid)
        order = order[np.argsort(classes[order], kind="stable")]
        token_states, targets, classes = (
            token_states.take(order, axis=0),
            targets[order],
            classes[order],
        )
        log_probs = np.zeros(len(order), token_states.dtype)
        token_grads = grads and np.zeros_like(token_states)

        def apply_softmax(
            layer: str, rows: slice, token_slice: slice, labels: np.ndarray
        ) -> None:
            matrix = weights[layer][rows]
            features = token_states[token_slice]
            scores = matrix @ features.T
            scores += weights[f"{layer}_bias"][rows]
            scores -= scores.max(axis=0)
            label_indices = labels.astype(np.intp) * len(labels) + np.arange(
                len(labels)
            )
            label_logits = scores.take(label_indices)
            totals = np.exp(scores, out=scores).sum(axis=0)
            log_probs[token_slice] += label_logits - np.log(totals)
            if grads:
                scores *= 1 / totals
                scores.ravel()[label_indices] -= 1
                grads[layer][rows] = scores @ features
                grads[f"{layer}_bias"][rows, 0] = scores @ np.ones_like(totals)
                token_grads[token_slice] += scores.T @ matrix

        apply_softmax("class", slice(None), slice(None), classes)
        token_bounds = np.searchsorted(classes, range(len(self._bounds)))
        symbol_bounds = self._bounds.tolist()
        for row_start, row_end, start, end in zip(
            symbol_bounds, symbol_bounds[1:], token_bounds, token_bounds[1:]
        ):
            if row_end - row_start > 1 and end > start:
                apply_softmax(
                    "symbol",
                    slice(row_start, row_end),
                    slice(start, end),
                    targets[start:end] - row_start,
                )

        inverse_order = np.zeros(len(is_valid), np.intp)
        inverse_order[order] = np.arange(len(order))
        if grads:
            time_major_grads = token_grads.take(inverse_order, axis=0)
            time_major_grads[~is_valid] = 0
            state_grads[:] = time_major_grads.reshape(
                len(states), -1, self.hidden
            ).transpose(0, 2, 1)
        return log_probs[inverse_order]


class Trainer:
    """Trains a network with Adam and truncated backpropagation through time."""

    def __init__(
        self, network: GRUNetwork, params: np.ndarray, learning_rate: float, steps: int
    ):
        self.flat = params.copy()
        self._network = network
        self._learning_rate = learning_rate
        self._steps = steps
        self._mean, self._square = np.zeros((2, len(params)), params.dtype)
        self._updates = 0

    def learn(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        """Run one training pass over a batch of texts, split into streams of equal length."""
        max_streams = max(1, _WINDOW_TOKENS // self._steps)
        n_streams = min(max_streams, 1 + len(symbols) // (self._steps * _MIN_WINDOWS))
        splits = np.linspace(0, len(symbols), n_streams + 1).astype(np.int64)
        # Fewer streams give noisier gradients, so scale the learning rate down.
        learning_rate = self._learning_rate * (n_streams / max_streams) ** 0.25
        state = np.zeros((self._network.hidden, n_streams), self.flat.dtype)
        for window in self._network.windows(symbols, offsets, splits, self._steps):
            gradient, state = self._network.gradient(self.flat, window, state)
            self._updates += 1
            self._mean += 0.1 * (gradient - self._mean)
            self._square += 0.01 * (gradient * gradient - self._square)
            bias_correction = (1 - 0.99**self._updates) ** 0.5 / (
                1 - 0.9**self._updates
            )
            self.flat -= (
                learning_rate
                * bias_correction
                * self._mean
                / (np.sqrt(self._square) + 1e-7)
            )
