"""Hierarchical softmax over any number of classes (Morin and Bengio 2005)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Nodes beyond this limit share rows of the linear layer, which bounds the model size.
MAX_HEADS = 256


@dataclass(frozen=True)
class ClassTree:
    """A hierarchical softmax tree whose leaves are the classes 0 to ``n_classes - 1``, in order.

    Each internal node has a *head*: rows of the linear layer that give a softmax over its children.
    A class's probability is the product along its path from the root. Empty branches are masked,
    so only valid classes are predicted. A single-level tree is equivalent to a flat softmax.
    """

    n_classes: int
    branching: int

    def __post_init__(self):
        if self.n_classes < 1 or self.branching < min(self.n_classes, 2):
            raise ValueError(f"{self} cannot hold its classes.")

    @property
    def width(self) -> int:
        return min(self.branching, self.n_classes)

    @property
    def level_sizes(self) -> list[int]:
        """The number of nodes at each level, from the root to the leaves."""
        sizes = [self.n_classes]
        while len(sizes) == 1 or sizes[0] > 1:
            sizes.insert(0, -(-sizes[0] // self.width))
        return sizes

    @property
    def output_size(self) -> int:
        """The number of rows required in the linear layer."""
        return min(sum(self.level_sizes[:-1]), MAX_HEADS) * self.width

    def losses(
        self,
        weight: np.ndarray,
        bias: np.ndarray,
        states: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return per-sample losses and the gradients of their sum w.r.t. weight, bias and states."""
        losses = np.zeros(len(states))
        d_weight, d_bias, d_states = gradients = [
            np.zeros_like(x) for x in (weight, bias, states)
        ]
        nodes = labels
        for level in reversed(range(len(self.level_sizes) - 1)):
            nodes, children = np.divmod(nodes, self.width)
            order, heads, log_probs = self._softmaxes(
                weight, bias, states, level, nodes
            )
            target_indices = np.arange(len(order)), children[order]
            losses[order] -= log_probs[target_indices]
            d_logits = np.exp(log_probs)
            sorted_states = states[order]
            d_sorted_states = np.empty_like(states)
            d_logits[target_indices] -= 1
            for rows, head in heads:
                d_weight[head] += d_logits[rows].T @ sorted_states[rows]
                d_bias[head] += d_logits[rows].sum(0)
                d_sorted_states[rows] = d_logits[rows] @ weight[head]
            d_states[order] += d_sorted_states
        return losses, gradients

    def predict(
        self, weight: np.ndarray, bias: np.ndarray, states: np.ndarray
    ) -> np.ndarray:
        """Return the most probable class for each state, breaking ties by lowest index.

        Uses branch and bound, visiting the most probable branches first. Path probability never
        increases with depth, so branches less probable than the current best class are pruned.
        """
        best_classes = np.zeros(len(states), np.int64)
        best_scores = np.full(len(states), -np.inf)
        last_level = len(self.level_sizes) - 2

        def search_subtree(
            level: int, rows: np.ndarray, nodes: np.ndarray, scores: np.ndarray
        ) -> None:
            path_scores = np.repeat(scores[:, None], self.width, axis=1)
            order, _, log_probs = self._softmaxes(
                weight, bias, states[rows], level, nodes
            )
            path_scores[order] += log_probs
            if level == last_level:
                leaves = nodes * self.width + path_scores.argmax(1)
                scores = path_scores.max(1)
                wins_tie = (scores == best_scores[rows]) & (leaves < best_classes[rows])
                is_better = (scores > best_scores[rows]) | wins_tie
                best_classes[rows[is_better]], best_scores[rows[is_better]] = (
                    leaves[is_better],
                    scores[is_better],
                )
                return
            for child_indices in (-path_scores).argsort(1, kind="stable").T:
                children = nodes * self.width + child_indices
                scores = path_scores[np.arange(len(rows)), child_indices]
                is_candidate = (scores >= best_scores[rows]) & (scores > -np.inf)
                if not is_candidate.any():
                    break
                search_subtree(
                    level + 1,
                    rows[is_candidate],
                    children[is_candidate],
                    scores[is_candidate],
                )

        search_subtree(
            0,
            np.arange(len(states)),
            np.zeros_like(best_classes),
            np.zeros(len(states)),
        )
        return best_classes

    def _softmaxes(
        self,
        weight: np.ndarray,
        bias: np.ndarray,
        states: np.ndarray,
        level: int,
        nodes: np.ndarray,
    ) -> tuple[np.ndarray, list[tuple[slice, slice]], np.ndarray]:
        """Return indices that sort states by head, active heads, and log probabilities in that order.

        Each head is a pair of slices: one into the sorted states and one into the linear layer.
        """
        sizes, width = self.level_sizes, self.width
        head_ids = (
            (sum(sizes[:level]) + nodes - 1) % (MAX_HEADS - 1) + 1 if level else nodes
        )
        order = np.argsort(head_ids, kind="stable")
        active_head_ids, starts = (
            x.tolist() for x in np.unique(head_ids[order], return_index=True)
        )
        heads = [
            (slice(start, end), slice(head_id * width, (head_id + 1) * width))
            for head_id, start, end in zip(
                active_head_ids, starts, [*starts[1:], len(order)]
            )
        ]
        sorted_states = states[order]
        logits = np.empty((len(order), width), np.result_type(states, weight, bias))
        for rows, head in heads:
            np.add(sorted_states[rows] @ weight[head].T, bias[head], logits[rows])
        logits[nodes[order, None] * width + np.arange(width) >= sizes[level + 1]] = (
            -np.inf
        )
        logits -= logits.max(1, keepdims=True)
        return order, heads, logits - np.log(np.exp(logits).sum(1, keepdims=True))
