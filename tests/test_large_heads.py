"""Tests for the cost of a training step in a model with thousands of classes."""

import tracemalloc
from unittest import mock

import numpy as np
from fleetprint.learning.class_tree import ClassTree


def test_softmax_is_computed_once_per_tree_level():
    tree = ClassTree(4096, 64)
    rng = np.random.default_rng(0)
    head_params = rng.normal(size=(tree.output_size, 4)), rng.normal(
        size=tree.output_size
    )
    states = rng.normal(size=(32, 4))
    labels = rng.integers(4096, size=32)
    with mock.patch.object(np, "log", wraps=np.log) as mock_log:
        losses, (d_weight, _, d_states) = tree.losses(*head_params, states, labels)
    assert mock_log.call_count == 2

    per_sample = [
        tree.losses(*head_params, states[[k]], labels[[k]]) for k in range(32)
    ]
    np.testing.assert_allclose(losses, [loss for (loss,), _ in per_sample])
    np.testing.assert_allclose(
        d_weight, sum(grads[0] for _, grads in per_sample), atol=1e-12
    )
    np.testing.assert_allclose(
        d_states, [grads[2][0] for _, grads in per_sample], atol=1e-12
    )
