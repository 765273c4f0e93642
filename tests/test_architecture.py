"""Tests for the layout of a model's tensors in its flat weight vector."""

import math
from unittest import mock

import numpy as np

from fleetprint.learning.architecture import Architecture


def test_tensor_offsets_are_cached():
    architecture = Architecture("gru", 3, 4, 2, 5, 0.0)
    first_weights = architecture.initial_weights(0)
    second_weights = architecture.initial_weights(1)
    architecture.tensors(first_weights)
    with mock.patch.object(math, "prod", wraps=math.prod) as mock_prod:
        tensors = architecture.tensors(second_weights)
    assert mock_prod.call_count == 0
    assert np.array_equal(architecture.flatten(tensors), second_weights)
    assert all(np.shares_memory(tensor, second_weights) for tensor in tensors.values())
