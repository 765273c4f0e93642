"""Recurrent classifier architecture, including tensor names and shapes."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
from numpy.typing import ArrayLike

from fleetprint.learning.class_tree import ClassTree

# Each recurrent tensor has one row block per gate: r, z, n for a GRU and i, f, g, o for an LSTM.
GATES_PER_CELL = {"gru": 3, "lstm": 4}


class ModelError(ValueError):
    """Raised when a model is missing or its definition is invalid."""


@dataclass(frozen=True)
class Architecture:
    """Stacked GRU or LSTM layers, with the top layer's final hidden state feeding a linear layer.

    The linear layer has one output per class or, if ``tree`` is set, the outputs of its heads.
    """

    cell: str
    input_size: int
    hidden_size: int
    num_layers: int
    output_size: int
    dropout: float
    tree: ClassTree | None = None

    def __post_init__(self):
        sizes = (self.input_size, self.hidden_size, self.num_layers, self.output_size)
        if self.cell not in GATES_PER_CELL:
            raise ModelError(
                f"The cell must be one of {sorted(GATES_PER_CELL)}, not {self.cell!r}."
            )
        if min(sizes) < 1:
            raise ModelError(f"Sizes must be positive: {self}")
        if self.output_size != self.classes.output_size:
            raise ModelError(f"{self.tree} does not have {self.output_size} outputs.")

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Tensor shapes by name: four per recurrent layer, in order, then two for the head."""
        n_rows = GATES_PER_CELL[self.cell] * self.hidden_size
        shapes = {}
        for layer in range(self.num_layers):
            layer_input_size = self.hidden_size if layer else self.input_size
            shapes[f"{self.cell}.weight_ih_l{layer}"] = (n_rows, layer_input_size)
            shapes[f"{self.cell}.weight_hh_l{layer}"] = (n_rows, self.hidden_size)
            shapes[f"{self.cell}.bias_ih_l{layer}"] = (n_rows,)
            shapes[f"{self.cell}.bias_hh_l{layer}"] = (n_rows,)
        head_shapes = {
            "fc.weight": (self.output_size, self.hidden_size),
            "fc.bias": (self.output_size,),
        }
        return shapes | head_shapes

    @property
    def n_weights(self) -> int:
        return sum(map(math.prod, self.shapes.values()))

    @property
    def classes(self) -> ClassTree:
        """The tree that maps outputs to classes. A flat softmax is a single-level tree."""
        return self.tree or ClassTree(self.output_size, self.output_size)

    def head(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight matrix and bias of the linear layer."""
        tensors = self.tensors(weights)
        return tensors["fc.weight"], tensors["fc.bias"]

    def tensors(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Return the named tensors as views into the flat weight vector."""
        return {
            name: weights[weight_slice].reshape(shape)
            for name, shape, weight_slice in self._places
        }

    def flatten(self, tensors: Mapping[str, ArrayLike]) -> np.ndarray:
        """Flatten named tensors, such as those exported by another framework, into one vector.

        Raises:
            ModelError: If a tensor is missing, unexpected, incorrectly shaped or not finite.
        """
        shapes = self.shapes
        arrays = {
            name: np.asarray(values, np.float64) for name, values in tensors.items()
        }
        valid_names = {
            n
            for n, a in arrays.items()
            if a.shape == shapes.get(n) and np.isfinite(a).all()
        }
        if invalid_names := (shapes.keys() | arrays.keys()) - valid_names:
            raise ModelError(
                f"These tensors do not fit {self}: {sorted(invalid_names)}"
            )
        return np.concatenate([arrays[name] for name in shapes], axis=None)

    def initial_weights(self, seed: int) -> np.ndarray:
        bound = self.hidden_size**-0.5
        return np.random.default_rng(seed).uniform(-bound, bound, self.n_weights)

    @cached_property
    def _places(self) -> list[tuple[str, tuple[int, ...], slice]]:
        """Each tensor's name, shape and slice of the flat vector, cached for use by every batch."""
        shapes = self.shapes
        offsets = [0, *accumulate(map(math.prod, shapes.values()))]
        return list(zip(shapes, shapes.values(), map(slice, offsets, offsets[1:])))
