"""NumPy forward and backward passes that each task runs on its partition of the sequences.

The LSTM and GRU cells follow Hochreiter and Schmidhuber (1997) and Cho et al. (2014). In both,
``u`` is the input projection onto the gates and ``v`` is the projection of the previous hidden
state. A :class:`Batch` stores only real time steps, so no computation is spent on padding.

Training runs layer by layer and caches every time step for backpropagation. Inference has no
backward pass, so it runs each time step through all layers and keeps only the current states.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fleetprint.learning.architecture import GATES_PER_CELL, Architecture
from fleetprint.operators.scaling import FEATURES

# Time steps x hidden units per `Sequences.by_length` batch; bounds a task's working memory.
_CELLS_PER_GRADIENT = 2_000_000

# Sequences x hidden units per inference batch; small enough to fit in a core's CPU cache.
_CELLS_PER_BATCH = 32_768

_HALF = np.array(0.5, np.float32)

_PACKED_STEP = np.dtype(("<f4", len(FEATURES)))


class Sequences:
    """An Arrow column of feature matrices, projected to a model's ``feature_indices``.

    Each matrix is either a list of time steps or a binary value from :func:`pack_sequences`.
    """

    def __init__(self, column: pa.Array, feature_indices: Sequence[int], dtype: type):
        if pa.types.is_nested(column.type):
            self.lengths = column.value_lengths().to_numpy()
            values = (
                column.flatten().flatten().to_numpy().reshape(self.lengths.sum(), -1)
            )
        else:
            matrices = column.to_pylist()
            self.lengths = (
                np.array([len(steps) for steps in matrices]) // _PACKED_STEP.itemsize
            )
            values = np.frombuffer(b"".join(matrices), _PACKED_STEP)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.steps = values.take(feature_indices, axis=1).astype(dtype, copy=False)

    def by_length(self, hidden_size: int) -> Iterator[Batch]:
        """Bucket all sequences into batches of similar length."""
        order = np.argsort(self.lengths, kind="stable")
        batch_ids = np.cumsum(self.lengths[order]) * hidden_size // _CELLS_PER_GRADIENT
        return (
            Batch(self, order[batch_ids == batch_id])
            for batch_id in np.unique(batch_ids)
        )

    def longest_first(self, batch_size: int) -> Iterator[np.ndarray]:
        """Yield sequence indices by descending length, ``batch_size`` at a time."""
        order = np.argsort(-self.lengths, kind="stable")
        return (
            order[start : start + batch_size]
            for start in range(0, len(order), batch_size)
        )


class Batch:
    """A batch of sequences, sorted by descending length and stored in time-major order.

    Attributes:
        members: The sequence indices, in the same order as the logits.
        spans: The row slice of ``steps`` for each time step.
        last: The row index of each sequence's final step.
    """

    def __init__(self, sequences: Sequences, indices: np.ndarray):
        self.members = indices[np.argsort(-sequences.lengths[indices], kind="stable")]
        lengths = sequences.lengths[self.members]
        time_idx, seq_idx = np.nonzero(np.arange(lengths[0])[:, None] < lengths)
        offsets = np.searchsorted(time_idx, np.arange(lengths[0] + 1))
        self.steps = sequences.steps[sequences.starts[self.members][seq_idx] + time_idx]
        self.last = offsets[lengths - 1] + np.arange(len(indices))
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        self.spans = _make_slices(self._starts, self._sizes)
        self._time = time_idx
        self._member = seq_idx
        self._layouts = {}
        self._earlier = offsets[np.maximum(time_idx - 1, 0)] + seq_idx

    def previous(self, states: np.ndarray) -> np.ndarray:
        """Return the previous state for each step, using zeros for the first time step."""
        prev_states = states.take(self._earlier, axis=0)
        prev_states[self.spans[0]] = 0
        return prev_states

    def layout(self, n_gates: int) -> _GateLayout:
        """Return the gate memory layout, which is cached and shared by all layers."""
        if n_gates not in self._layouts:
            starts = n_gates * self._starts + np.arange(n_gates)[:, None] * self._sizes
            rows = starts[:, self._time] + self._member
            sources = np.empty(rows.size, rows.dtype)
            sources[rows.ravel()] = np.arange(rows.size)
            per_gate = [
                _make_slices(gate_starts, self._sizes) for gate_starts in starts
            ]
            first_two_gates, all_gates = (
                _make_slices(starts[0], n * self._sizes) for n in (2, n_gates)
            )
            self._layouts[n_gates] = _GateLayout(
                rows, sources, per_gate, first_two_gates, all_gates
            )
        return self._layouts[n_gates]


class _GateLayout(NamedTuple):
    """The layout of a batch's gates in one matrix, ordered by time step, gate, then sequence.

    This keeps each step's data contiguous, which makes NumPy calls on small arrays much faster.

    Attributes:
        rows: The matrix row index for each gate and each step in the batch.
        sources: The inverse permutation of ``rows``.
        each: For each gate, its row slice at each time step.
        first_two: The row slice of the first two gates at each time step.
        every: The row slice of all gates at each time step.
    """

    rows: np.ndarray
    sources: np.ndarray
    each: list[list[slice]]
    first_two: list[slice]
    every: list[slice]

    def by_time(self, by_gate: np.ndarray) -> np.ndarray:
        return by_gate.reshape(len(self.sources), -1).take(self.sources, axis=0)


def pack_sequences(column: pa.Array) -> pa.Array:
    """Serialize each feature matrix to float32 bytes, which Spark transfers without decoding."""
    values = pa.py_buffer(
        column.flatten().flatten().to_numpy().astype(_PACKED_STEP.base)
    )
    ends = np.cumsum(column.value_lengths().to_numpy()) * _PACKED_STEP.itemsize
    offsets = pa.array(np.append(0, ends), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), len(column), [None, offsets, values])


def compute_logits(
    architecture: Architecture, weights: np.ndarray, sequences: Sequences
) -> np.ndarray:
    """Return one row of logits per sequence in the dtype of ``weights``, with dropout disabled."""
    head_weights, head_bias = architecture.head(weights)
    return (
        compute_final_states(architecture, weights, sequences) @ head_weights.T
        + head_bias
    )


def compute_final_states(
    architecture: Architecture, weights: np.ndarray, sequences: Sequences
) -> np.ndarray:
    """Return the top layer's final hidden state for each sequence, with dropout disabled."""
    input_size = architecture.input_size
    hidden_size = architecture.hidden_size
    step_fn = {"gru": _step_gru, "lstm": _step_lstm}[architecture.cell]
    layers = [
        _fuse_layer_weights(architecture.cell, layer)
        for layer in _unpack_layer_weights(architecture, weights)
    ]
    layer_ends = input_size + (1 + hidden_size) * np.arange(1, len(layers) + 1)
    final_states = np.empty((len(sequences.lengths), hidden_size), weights.dtype)
    for indices in sequences.longest_first(max(_CELLS_PER_BATCH // hidden_size, 1)):
        starts = sequences.starts[indices]
        lengths = sequences.lengths[indices]
        # Each row holds a sequence's current input, then a bias input (1) and state per layer.
        buffer = np.zeros((len(indices), layer_ends[-1]), weights.dtype)
        buffer[:, layer_ends - hidden_size - 1] = 1
        cell_states = np.zeros((len(layers), len(indices), hidden_size), weights.dtype)
        for t in range(lengths[0]):
            n_active = np.count_nonzero(lengths > t)
            buffer[:n_active, :input_size] = sequences.steps[starts[:n_active] + t]
            for matrices, end, cell_state in zip(layers, layer_ends, cell_states):
                step_fn(
                    matrices,
                    buffer[:n_active, end - matrices[0].shape[1] : end],
                    cell_state[:n_active],
                )
        final_states[indices] = buffer[:, -hidden_size:]
    return final_states


def loss_and_gradient(
    architecture: Architecture,
    weights: np.ndarray,
    batch: Batch,
    labels: np.ndarray,
    rng: np.random.Generator | None = None,
) -> tuple[float, np.ndarray]:
    """Return the batch's summed cross-entropy and its gradient. Passing ``rng`` enables dropout."""
    layers = _unpack_layer_weights(architecture, weights)
    keep_prob = weights.dtype.type(1 - architecture.dropout)
    inputs, layer_caches = batch.steps, []
    for layer in layers:
        states, backward = _forward_layer(architecture.cell, layer, inputs, batch)
        output_rows = batch.last if layer is layers[-1] else slice(None)
        mask = (
            (rng.random(states.shape, np.float32)[output_rows] < keep_prob) / keep_prob
            if rng
            else 1
        )
        layer_caches.append((inputs, states, backward, output_rows, mask))
        inputs = states[output_rows] * mask
    losses, (*gradients, d_outputs) = architecture.classes.losses(
        *architecture.head(weights), inputs, labels[batch.members]
    )

    for w_ih, *_ in layers[::-1]:
        inputs, states, backward, output_rows, mask = layer_caches.pop()
        d_states = np.zeros_like(states)
        prev_states = batch.previous(states)
        d_states[output_rows] = d_outputs * mask
        d_u, d_v = backward(d_states, prev_states)
        d_b_ih = d_u.sum(0)
        d_b_hh = d_b_ih if d_v is d_u else d_v.sum(0)
        gradients[:0] = d_u.T @ inputs, d_v.T @ prev_states, d_b_ih, d_b_hh
        if layer_caches:
            d_outputs = d_u @ w_ih.reshape(-1, inputs.shape[1])
    return float(losses.sum()), np.concatenate(gradients, axis=None)


def _unpack_layer_weights(
    architecture: Architecture, weights: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Return each recurrent layer's two weight matrices and two biases, split by gate."""
    recurrent_tensors = list(architecture.tensors(weights).values())[:-2]
    by_gate = [
        t.reshape(GATES_PER_CELL[architecture.cell], architecture.hidden_size, -1)
        for t in recurrent_tensors
    ]
    return list(zip(*(by_gate[k::4] for k in range(4))))


def _fuse_layer_weights(cell: str, layer: tuple) -> list[np.ndarray]:
    """Fuse a layer's weights and biases into matrices applied to ``[input, 1, state]``.

    Sigmoid gate weights are halved so that the gates can share one tanh call. The GRU reset gate
    scales only ``v``, so the candidate gate keeps separate matrices for ``u`` and ``v``.
    """
    w_ih, w_hh, b_ih, b_hh = layer
    gates = np.concatenate([w_ih, b_ih + b_hh, w_hh], axis=2)
    if cell == "lstm":
        i, f, g, o = gates
        matrices = [np.stack([i / 2, f / 2, o / 2, g])]
    else:
        matrices = [
            gates[:2] / 2,
            np.hstack([w_ih[2], b_ih[2]]),
            np.hstack([b_hh[2], w_hh[2]]),
        ]
    return [matrix.mT.copy() for matrix in matrices]


def _step_gru(
    matrices: list[np.ndarray], reads: np.ndarray, memory: np.ndarray
) -> None:
    """Run one GRU step in place on the states at the end of ``reads``; ``memory`` is unchanged."""
    (w_gates, w_u, w_v), hidden_size = matrices, memory.shape[1]
    h, (r, z) = reads[:, -hidden_size:], _apply_gate_activations(reads @ w_gates, 2)
    r *= reads[:, -hidden_size - 1 :] @ w_v
    r += reads[:, :-hidden_size] @ w_u
    n = np.tanh(r, out=r)
    z *= h - n
    np.add(n, z, out=h)


def _step_lstm(
    matrices: list[np.ndarray], reads: np.ndarray, memory: np.ndarray
) -> None:
    """Run one LSTM step in place on the states at the end of ``reads`` and the cell ``memory``."""
    i, f, o, g = _apply_gate_activations(reads @ matrices[0], 3)
    g *= i
    memory *= f
    memory += g
    np.multiply(o, np.tanh(memory, out=g), out=reads[:, -memory.shape[1] :])


def _apply_gate_activations(gates: np.ndarray, n_sigmoid: int) -> np.ndarray:
    """Apply sigmoid to the first ``n_sigmoid`` (pre-halved) gates and tanh to the rest in place."""
    np.tanh(gates, out=gates)
    gates[:n_sigmoid] *= _HALF
    gates[:n_sigmoid] += _HALF
    return gates


def _forward_layer(cell: str, layer: tuple, inputs: np.ndarray, batch: Batch) -> tuple:
    """Run a layer's forward pass and return its hidden states and a backward function.

    The backward function takes the gradient of the states and :meth:`Batch.previous` of the states,
    and returns the gradients of ``u`` and ``v``. It computes local gate derivatives for all steps
    at once, so backpropagation through time only has to scale them by the upstream gradient.

    Sigmoid is computed via tanh to avoid overflow, which requires halving its inputs.
    """
    w_ih, w_hh, b_ih, b_hh = layer
    u = inputs @ w_ih.mT
    u += b_ih.mT
    return {"gru": _forward_gru, "lstm": _forward_lstm}[cell](u, w_hh, b_hh.mT, batch)


def _forward_gru(u, w_hh, b_hh, batch: Batch) -> tuple[np.ndarray, Callable]:
    add, multiply, tanh = np.add, np.multiply, np.tanh
    layout = batch.layout(3)
    states = np.empty_like(u[0])
    hidden_size = u.shape[2]
    gate_scales = np.array([0.5, 0.5, 1], u.dtype)[:, None, None]
    u[:2] *= _HALF
    gates = layout.by_time(u)
    w_hh_scaled = (w_hh * gate_scales).reshape(-1, hidden_size).T.copy()
    biases = (b_hh * gate_scales).reshape(1, -1).repeat(len(batch.members), axis=0)
    v_n, h, n_active = np.empty_like(states), np.zeros_like(states[batch.spans[0]]), 0
    for span, r_z_span, r_span, z_span, n_span in zip(
        batch.spans, layout.first_two, *layout.each
    ):
        if n_active != span.stop - span.start:
            n_active = span.stop - span.start
            h = h[:n_active]
            bias = biases[:n_active]
            projection = np.empty((n_active, 3 * hidden_size), u.dtype)
            by_sequence = projection.reshape(-1, hidden_size)
            order = _gate_major_indices(3, n_active)
            v = np.empty_like(by_sequence)
            v_r_z = v[: 2 * n_active]
            scratch = v[2 * n_active :]
        add(h.dot(w_hh_scaled, projection), bias, projection)
        by_sequence.take(order, 0, v, "clip")
        v_n[span] = scratch
        r_z, n = gates[r_z_span], gates[n_span]
        tanh(add(r_z, v_r_z, r_z), r_z)
        add(multiply(r_z, _HALF, r_z), _HALF, r_z)
        tanh(add(n, multiply(gates[r_span], scratch, scratch), n), n)
        multiply(gates[z_span], np.subtract(h, n, scratch), scratch)
        h = add(n, scratch, states[span])

    def backward(d_states, prev_states):
        r, z, n = gates.take(layout.rows, axis=0)
        one_minus_z = 1 - z
        local_grad_n = one_minus_z * (1 - n * n)
        local_grad_z = (prev_states - n) * z * one_minus_z
        local_grads = np.stack(
            [local_grad_n * v_n * r * (1 - r), local_grad_z, local_grad_n * r], axis=1
        )
        d_v = local_grads.reshape(len(states), -1)
        w_hh_2d = w_hh.reshape(-1, hidden_size)
        # Gradient from later time steps; zero until the backward pass reaches a sequence's end.
        d_carry = np.zeros((len(batch.members), hidden_size), u.dtype)
        n_active = 0
        gather_indices = np.arange(len(d_carry)).repeat(3)
        for span in batch.spans[::-1]:
            if n_active != span.stop - span.start:
                n_active = span.stop - span.start
                d_h_next = d_carry[:n_active]
                rows = gather_indices[: 3 * n_active]
                gather_buffer = np.empty((3 * n_active, hidden_size), u.dtype)
                upstream_grads = gather_buffer.reshape(n_active, -1)
            d_h = d_states[span]
            d_v_t = d_v[span]
            z_t = z[span]
            add(d_h, d_h_next, d_h).take(rows, 0, gather_buffer, "clip")
            multiply(d_v_t, upstream_grads, d_v_t).dot(w_hh_2d, d_h_next)
            add(d_h_next, multiply(d_h, z_t, z_t), d_h_next)
        d_u = d_v.copy()
        d_u[:, -hidden_size:] = local_grad_n * d_states
        return d_u, d_v

    return states, backward


def _forward_lstm(u, w_hh, b_hh, batch: Batch) -> tuple[np.ndarray, Callable]:
    add, multiply, tanh = np.add, np.multiply, np.tanh
    layout, hidden_size = batch.layout(4), u.shape[2]
    gate_scales = np.array([0.5, 0.5, 1, 0.5], u.dtype)[:, None, None]
    u += b_hh
    u *= gate_scales
    tanh_gates = layout.by_time(u)
    w_hh_scaled = (w_hh * gate_scales).reshape(-1, hidden_size).T.copy()
    states, cell_states, tanh_c = np.empty_like(u[:3])
    h = c = np.zeros_like(states[batch.spans[0]])
    n_active = 0
    for span, gates_span, g_span in zip(batch.spans, layout.every, layout.each[2]):
        if n_active != span.stop - span.start:
            n_active = span.stop - span.start
            h = h[:n_active]
            c = c[:n_active]
            projection = np.empty((n_active, 4 * hidden_size), u.dtype)
            by_sequence = projection.reshape(-1, hidden_size)
            order = _gate_major_indices(4, n_active)
            v = np.empty_like(by_sequence)
            i, f, o = v[:n_active], v[n_active : 2 * n_active], v[3 * n_active :]
        h.dot(w_hh_scaled, projection)
        gates = tanh_gates[gates_span]
        tanh(add(gates, by_sequence.take(order, 0, v, "clip"), gates), gates)
        add(multiply(gates, _HALF, v), _HALF, v)
        c = add(
            multiply(f, c, f), multiply(i, tanh_gates[g_span], i), cell_states[span]
        )
        h = multiply(o, tanh(c, tanh_c[span]), states[span])

    def backward(d_states, prev_states):
        i, f, g, o = tanh_gates.take(layout.rows, axis=0)
        for sigmoid_gate in i, f, o:
            add(multiply(sigmoid_gate, _HALF, sigmoid_gate), _HALF, sigmoid_gate)
        local_grad_c = o * (1 - tanh_c * tanh_c)
        local_grad_f = batch.previous(cell_states) * f * (1 - f)
        d_gates = np.hstack(
            [g * i * (1 - i), local_grad_f, i * (1 - g * g), tanh_c * o * (1 - o)]
        )
        w_hh_2d = w_hh.reshape(-1, hidden_size)
        batch_size = len(batch.members)
        n_active = 0
        # Cell then hidden state gradients; zero until the backward pass reaches a sequence's end.
        d_carry = np.zeros((2 * batch_size, hidden_size), u.dtype)
        gather_indices = np.arange(batch_size)[:, None] + [0, 0, 0, batch_size]
        for span in batch.spans[::-1]:
            if n_active != span.stop - span.start:
                n_active = span.stop - span.start
                d_c = d_carry[:n_active]
                d_h = d_carry[batch_size : batch_size + n_active]
                rows = gather_indices[:n_active]
                gather_buffer = np.empty((n_active, 4, hidden_size), u.dtype)
                upstream_grads = gather_buffer.reshape(n_active, -1)
            d_gates_t = d_gates[span]
            local_grad_c_t = local_grad_c[span]
            add(d_states[span], d_h, d_h)
            add(multiply(d_h, local_grad_c_t, local_grad_c_t), d_c, d_c)
            d_carry.take(rows, 0, gather_buffer, "clip")
            multiply(d_gates_t, upstream_grads, d_gates_t).dot(w_hh_2d, d_h)
            multiply(d_c, f[span], d_c)
        return d_gates, d_gates

    return states, backward


@lru_cache
def _gate_major_indices(n_gates: int, n_members: int) -> np.ndarray:
    """Return indices that reorder a time step's rows from sequence-major to gate-major order."""
    return np.arange(n_members * n_gates).reshape(n_members, n_gates).T.ravel()


def _make_slices(starts: np.ndarray, sizes: np.ndarray) -> list[slice]:
    return list(map(slice, starts.tolist(), (starts + sizes).tolist()))
