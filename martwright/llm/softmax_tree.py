"""Hierarchical softmax: a token's probability is the product of the branch probabilities on its root-to-leaf path.

The tree is a Huffman tree built from token counts, so a frequent token needs only one or two small softmaxes
instead of a sum over the whole vocabulary, and the probabilities still sum to one.
"""

from __future__ import annotations

import heapq
from itertools import pairwise

import numpy as np

from martwright.llm.batches import lengths_to_offsets, concat_ranges, run_bounds
from martwright.llm.kernels import LOGIT_LIMIT, exp_in_place, row_sums

BRANCHES = 16


class SoftmaxTree:
    """Huffman tree structure. Leaves are numbered left to right, so each branch covers a contiguous range of them.

    Attributes:
        leaves: The leaf index of each token.
        bounds: For each node, the first leaf of each branch, followed by the exclusive end of the last branch.
        extents: The first and last columns of ``bounds``.
        log_priors: For each node, the log probability of each branch, from token counts with add-one smoothing.
    """

    def __init__(self, counts: np.ndarray):
        weights = [*(counts + 1).tolist(), *[0] * (-(len(counts) - 1) % (BRANCHES - 1))]
        heap = sorted(zip(weights, range(len(weights))))
        sizes = [1] * len(weights)
        children = []
        while len(heap) > 1:
            children.append([heapq.heappop(heap)[1] for _ in range(BRANCHES)])
            for totals in (weights, sizes):
                totals.append(sum(totals[child] for child in children[-1]))
            heapq.heappush(heap, (weights[-1], len(weights) - 1))

        self.bounds = np.pad(np.take(sizes, children).cumsum(axis=1), ((0, 0), (1, 0)))
        first_leaf = np.zeros(len(weights), np.min_scalar_type(sizes[-1]))
        for node in range(-1, -len(children) - 1, -1):
            self.bounds[node] += first_leaf[node]
            first_leaf[children[node]] = self.bounds[node, :-1]
        self.leaves, self.extents = (
            first_leaf[: len(counts)],
            self.bounds.T[[0, -1]].copy(),
        )
        priors = (
            np.take(weights, children) / np.array(weights[-len(children) :])[:, None]
        )
        self.log_priors = np.log(np.maximum(priors, np.exp(-LOGIT_LIMIT)))


class TreePaths:
    """Root-to-leaf paths for a batch of target tokens, predicted from the given ``rows`` of ``hidden``.

    Targets are sorted by leaf, so those under a node are contiguous and one matrix product gives the node's logits.
    ``weights`` has shape (nodes, branches, width).
    """

    def __init__(
        self,
        tree: SoftmaxTree,
        weights: np.ndarray,
        hidden: np.ndarray,
        rows: np.ndarray,
        targets: np.ndarray,
    ):
        leaves = tree.leaves.take(targets)
        self._order = np.argsort(leaves, kind="stable")
        self._rows = rows.take(self._order)
        self._shape = hidden.shape
        self._hidden, leaves = hidden.take(self._rows, axis=0), leaves.take(self._order)

        run_offsets = run_bounds(leaves).astype(np.int32)
        leaf_offsets = np.repeat(
            run_offsets,
            np.diff(leaves[run_offsets[:-1]], prepend=-1, append=tree.bounds[-1, -1]),
        )
        self.nodes = np.flatnonzero(np.less(*leaf_offsets.take(tree.extents)))
        self._weights, branch_offsets = (
            weights.take(self.nodes, axis=0),
            leaf_offsets[tree.bounds[self.nodes]],
        )
        self._starts = branch_offsets[:, 0]
        self._passing = branch_offsets[:, -1] - branch_offsets[:, 0]
        node_offsets = lengths_to_offsets(self._passing).tolist()
        self._tokens = list(
            map(slice, self._starts.tolist(), branch_offsets[:, -1].tolist())
        )
        branches = np.repeat(
            np.tile(np.arange(BRANCHES), len(branch_offsets)),
            np.diff(branch_offsets).ravel(),
        )
        self._taken = np.arange(0, BRANCHES * len(branches), BRANCHES) + branches

        self._odds = np.empty((len(branches), BRANCHES), hidden.dtype)
        self._odds_by_node = [
            self._odds[start:stop] for start, stop in pairwise(node_offsets)
        ]
        for token_slice, node_weights, logits in zip(
            self._tokens, self._weights.mT.copy(), self._odds_by_node
        ):
            self._hidden[token_slice].dot(node_weights, logits)
        self._totals = row_sums(exp_in_place(self._odds))

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each target."""
        target_indices = self._order.take(concat_ranges(self._starts, self._passing))
        return np.bincount(
            target_indices, np.log(self._odds.take(self._taken) / self._totals)
        )

    def gradients(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients with respect to ``hidden`` and the weights of ``nodes``.

        Overwrites ``_odds`` in place with the logit gradients, so this must be the last call on the instance.
        """
        self._odds *= (1 / self._totals)[:, None]
        self._odds.reshape(-1)[self._taken] -= 1
        grad_hidden = np.zeros((len(self._rows) + 1, self._shape[1]), self._odds.dtype)
        grad_weights = []
        for token_slice, node_weights, grad_logits in zip(
            self._tokens, self._weights, self._odds_by_node
        ):
            grad_view = grad_hidden[token_slice]
            grad_view += grad_logits.dot(node_weights)
            grad_weights.append(grad_logits.T.dot(self._hidden[token_slice]))
        sorted_positions = np.full(self._shape[0], -1)
        sorted_positions[self._rows] = np.arange(len(self._rows))
        return grad_hidden.take(sorted_positions, axis=0), np.concatenate(grad_weights)
