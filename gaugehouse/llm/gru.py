"""A gated recurrent unit (GRU) network with a class-factored softmax, run within a single task.

Each document is a sequence of symbols terminated by ``END_SYMBOL``. Documents are packed into a
grid of time steps by lanes (the batch dimension) and processed one window of steps at a time. The
hidden state is carried across windows and reset after every ``END_SYMBOL``; backpropagation is
truncated at window boundaries.
"""

import heapq
from dataclasses import dataclass
from math import prod
from types import SimpleNamespace

import numpy as np

from gaugehouse.llm.arrays import lengths_to_bounds, concat_ranges, row_sums

END_SYMBOL = 0
_MAX_LANES = 512
_MIN_UPDATES = 120
_MAX_SAFE_EXPONENT = 70


@dataclass(frozen=True)
class GruNetwork:
    """The network architecture. Parameters are a single flat vector owned by the caller.

    ``class_of`` maps each symbol to its class. The first (head) classes are the symbol ranges
    delimited by ``head_bounds`` and have a softmax over their members; for the remaining classes
    only the class is predicted. ``window`` is the truncated backpropagation length in steps.
    """

    class_of: np.ndarray
    head_bounds: np.ndarray
    hidden: int
    window: int

    def initial(self, symbol_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return random initial parameters whose predictions approximate the symbol frequencies."""
        num_params = sum(map(prod, self._shapes().values()))
        params = (
            np.random.default_rng(seed)
            .normal(0, self.hidden**-0.5, num_params)
            .astype(np.float32)
        )
        weights = self._views(params)
        weights.from_input[:, -1] = 0
        # Spread the update gate biases so that units retain state over different time scales.
        weights.from_input[: self.hidden, -1] = np.linspace(-1, 3, self.hidden)
        weights.to_class *= 0.1
        weights.to_word *= 0.1
        weights.to_class[:, -1] = np.log1p(np.bincount(self.class_of, symbol_counts))
        weights.to_word[:, -1] = np.log1p(symbol_counts[: self.head_bounds[-1]])
        return params

    def train(
        self, initial_params: np.ndarray, stream: np.ndarray, learning_rate: float
    ) -> np.ndarray:
        """Run one epoch of Adam over concatenated documents and return the updated parameters."""
        num_lanes = int(
            np.clip(len(stream) // (self.window * _MIN_UPDATES), 1, _MAX_LANES)
        )
        shape = num_lanes, -(-len(stream) // num_lanes)
        inputs, targets = (
            np.resize(seq, shape).T for seq in (np.roll(stream, 1), stream)
        )
        params = initial_params.copy()
        first_moment = np.zeros_like(initial_params)
        second_moment = np.zeros_like(initial_params)
        state = np.zeros((self.hidden, num_lanes), params.dtype)
        windows = _window_slices(len(inputs), self.window)
        for step, rows in enumerate(windows, 1):
            _, gradient, state = self.gradient(
                params, inputs[rows], targets[rows], state
            )
            gradient /= max(1.0, float(np.linalg.norm(gradient)))
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            step_size = learning_rate * min(
                1.0, step / 10, 2 * (len(windows) + 1 - step) / len(windows)
            )
            step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            params -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
        return params

    def log_likelihoods(
        self, params: np.ndarray, symbols: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood (natural log) of each document's full symbol sequence."""
        lengths = np.diff(bounds)
        num_lanes = int(np.clip(len(symbols) // lengths.max(), 1, _MAX_LANES))
        doc_lanes, start_steps = _assign_lanes(lengths, num_lanes)
        grid = np.full(
            (num_lanes, (start_steps + lengths).max() + 1), END_SYMBOL, symbols.dtype
        )
        for doc, start in enumerate(start_steps + 1):
            grid[doc_lanes[doc], start : start + lengths[doc]] = symbols[
                bounds[doc] : bounds[doc + 1]
            ]
        inputs, targets = grid.T[:-1], grid.T[1:]

        weights = self._views(params)
        state = np.zeros((self.hidden, num_lanes), params.dtype)
        log_probs = np.empty((num_lanes, len(targets)), params.dtype)
        for rows in _window_slices(len(inputs), self.window * _MAX_LANES // num_lanes):
            states = self._forward(weights, inputs[rows], state).states
            state = states[-1]
            log_probs[:, rows] = self._predict(weights, states, targets[rows])[0].T
        token_log_probs = log_probs.take(
            concat_ranges(doc_lanes * len(targets) + start_steps, lengths)
        )
        return row_sums(token_log_probs.astype(np.float64), bounds)

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean loss, its gradient and the final hidden state for one window."""
        gradient = np.zeros_like(params)
        weights = self._views(params)
        grads = self._views(gradient)
        cache = self._forward(weights, inputs, state)
        log_probs, state_grads = self._predict(weights, cache.states, targets, grads)
        self._backward(weights, cache, state_grads, grads)
        return -float(log_probs.mean()), gradient / targets.size, cache.states[-1]

    def _forward(
        self, weights, inputs: np.ndarray, state: np.ndarray
    ) -> SimpleNamespace:
        """Run the forward pass and return the activations, shaped (steps, units, lanes).

        Each step's input block concatenates the input embedding, a constant 1 for the bias and
        the previous hidden state.
        """
        units, (num_steps, num_lanes) = self.hidden, inputs.shape
        fused_weights = self._joint_matrix(weights)
        # The sigmoid is computed as (1 + tanh(x / 2)) / 2.
        fused_weights[: 2 * units] *= 0.5
        blocks = np.empty((num_steps, 2 * units + 1, num_lanes), state.dtype)
        blocks[:, :units] = weights.embedding.take(inputs, axis=0).transpose(0, 2, 1)
        blocks[:, units] = 1
        gates = np.empty((num_steps, 4 * units, num_lanes), state.dtype)
        states = np.empty((num_steps, units, num_lanes), state.dtype)
        carry_masks = (inputs != END_SYMBOL).astype(state.dtype, order="C")
        for block, gate, carry_mask, next_state in zip(
            blocks, gates, carry_masks, states
        ):
            prev_state = np.multiply(state, carry_mask, out=block[-units:])
            np.matmul(fused_weights, block, out=gate)
            update, reset, candidate, recurrent = gate.reshape(4, units, -1)
            sigmoid = np.tanh(gate[: 2 * units], out=gate[: 2 * units])
            sigmoid += 1
            sigmoid *= 0.5
            candidate += np.multiply(reset, recurrent, out=next_state)
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=next_state)
            state *= update
            state += candidate
        return SimpleNamespace(
            inputs=inputs,
            carries=carry_masks,
            blocks=blocks,
            gates=gates,
            states=states,
        )

    def _backward(self, weights, cache, state_grads: np.ndarray, grads) -> None:
        """Backpropagate the per-step state gradients through the window, writing to ``grads``."""
        units, (num_steps, num_lanes) = self.hidden, cache.inputs.shape
        fused_weights = self._joint_matrix(weights)
        fused_grads = np.zeros_like(fused_weights)
        gate_grads = np.empty_like(cache.gates[0])
        d_update, d_reset, d_candidate, d_recurrent = gate_grads.reshape(4, units, -1)
        input_grads = np.empty((units, num_steps, num_lanes))
        d_from_next_step = 0
        for step in reversed(range(num_steps)):
            block = cache.blocks[step]
            update, reset, candidate, recurrent = cache.gates[step].reshape(
                4, units, -1
            )
            d_state = state_grads[step] + d_from_next_step
            d_prev_state = d_state * update
            d_candidate_out = d_state - d_prev_state
            np.multiply(d_candidate_out, cache.states[step] - candidate, out=d_update)
            np.multiply(d_candidate_out, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_candidate, reset, out=d_recurrent)
            np.multiply(d_recurrent * recurrent, 1 - reset, out=d_reset)
            fused_grads += gate_grads @ block.T
            d_block = fused_weights.T @ gate_grads
            input_grads[:, step] = d_block[:units]
            d_from_next_step = (d_prev_state + d_block[-units:]) * cache.carries[step]
        grads.from_input[:] = fused_grads[: 3 * units, :-units]
        grads.from_state[:] = np.delete(
            fused_grads[:, -units:], np.s_[2 * units : -units], 0
        )
        symbols = cache.inputs.ravel().astype(np.intp)
        for unit, grad in enumerate(input_grads):
            grads.embedding[:, unit] = np.bincount(
                symbols, grad.ravel(), len(self.class_of)
            )

    def _joint_matrix(self, weights) -> np.ndarray:
        """Build the fused matrix for both gates and the candidate's input and recurrent terms."""
        units = self.hidden
        fused_weights = np.zeros((4 * units, 2 * units + 1), weights.from_input.dtype)
        fused_weights[: 3 * units, :-units] = weights.from_input
        fused_weights[: 2 * units, -units:] = weights.from_state[:-units]
        fused_weights[-units:, -units:] = weights.from_state[-units:]
        return fused_weights

    def _predict(self, weights, states: np.ndarray, targets: np.ndarray, grads=None):
        """Return the targets' log probabilities and the hidden state gradients.

        If ``grads`` is given, the output layer gradients are written to it. Otherwise no gradients
        are computed and the second result is ``None``.
        """
        features = np.ones((self.hidden + 1, targets.size), states.dtype)
        features[:-1].reshape(-1, *targets.shape)[:] = states.transpose(1, 0, 2)
        symbols = targets.ravel().astype(np.intp)
        classes = self.class_of.take(symbols)
        compute_grads = grads is not None
        log_probs, layer_grads = _softmax(
            weights.to_class, features, classes, compute_grads
        )
        if compute_grads:
            grads.to_class[:], feature_grads = layer_grads

        num_head_classes = len(self.head_bounds) - 1
        group_bounds = lengths_to_bounds(
            np.bincount(classes, minlength=num_head_classes)[:num_head_classes]
        )
        head_indices = np.argsort(classes, kind="stable")[: group_bounds[-1]]
        head_features = features.take(head_indices, axis=1)
        head_symbols = symbols.take(head_indices)
        # The last column stays zero and is shared by all targets outside the head classes.
        head_feature_grads = np.zeros(
            (self.hidden, len(head_indices) + 1), states.dtype
        )
        for class_id in np.flatnonzero(
            (np.diff(group_bounds) > 0) & (np.diff(self.head_bounds) > 1)
        ):
            words = slice(*self.head_bounds[class_id : class_id + 2])
            group = slice(*group_bounds[class_id : class_id + 2])
            word_log_probs, layer_grads = _softmax(
                weights.to_word[words],
                head_features[:, group],
                head_symbols[group] - words.start,
                compute_grads,
            )
            log_probs[head_indices[group]] += word_log_probs
            if compute_grads:
                grads.to_word[words], head_feature_grads[:, group] = layer_grads
        if not compute_grads:
            return log_probs.reshape(targets.shape), None
        grad_columns = np.full(targets.size, len(head_indices))
        grad_columns[head_indices] = np.arange(len(head_indices))
        feature_grads += head_feature_grads.take(grad_columns, axis=1)
        state_grads = feature_grads.reshape(self.hidden, *targets.shape).transpose(
            1, 0, 2
        )
        return log_probs.reshape(targets.shape), state_grads

    def _shapes(self) -> dict[str, tuple[int, int]]:
        """Return each weight matrix's shape. An extra last column, if present, holds the biases."""
        units = self.hidden
        num_classes = int(self.class_of.max()) + 1
        num_words = self.head_bounds[-1]
        return {
            "embedding": (len(self.class_of), units),
            "from_input": (3 * units, units + 1),
            "from_state": (3 * units, units),
            "to_class": (num_classes, units + 1),
            "to_word": (num_words, units + 1),
        }

    def _views(self, params: np.ndarray) -> SimpleNamespace:
        shapes = self._shapes()
        parts = np.split(params, np.cumsum([prod(shape) for shape in shapes.values()]))
        views = {name: part.reshape(shapes[name]) for name, part in zip(shapes, parts)}
        return SimpleNamespace(**views)


def _window_slices(num_steps: int, window_size: int) -> list[slice]:
    return [
        slice(start, start + window_size) for start in range(0, num_steps, window_size)
    ]


def _softmax(
    weights: np.ndarray, features: np.ndarray, targets: np.ndarray, compute_grads: bool
):
    """Return the targets' log probabilities and, optionally, the weight and state gradients."""
    logits = weights @ features
    # Features are in [-1, 1], so exp can only overflow or underflow when the weights are large.
    if np.abs(weights).sum(axis=1).max() > _MAX_SAFE_EXPONENT:
        logits -= logits.max(axis=0)
    target_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    log_probs = logits.take(target_indices)
    probs = np.exp(logits, out=logits)
    normalizers = np.ones(len(probs), probs.dtype) @ probs
    log_probs -= np.log(normalizers)
    if not compute_grads:
        return log_probs, None
    probs *= 1 / normalizers
    probs.ravel()[target_indices] -= 1
    return log_probs, (probs @ features.T, weights[:, :-1].T @ probs)


def _assign_lanes(lengths: np.ndarray, num_lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign documents, longest first, to the least-loaded lane; return lanes and start steps."""
    doc_lanes, start_steps = np.empty((2, len(lengths)), np.int64)
    lane_heap = [(0, lane) for lane in range(num_lanes)]
    for doc in np.argsort(-lengths, kind="stable"):
        lane_length, lane = lane_heap[0]
        start_steps[doc], doc_lanes[doc] = lane_length, lane
        heapq.heapreplace(lane_heap, (lane_length + int(lengths[doc]), lane))
    return doc_lanes, start_steps
