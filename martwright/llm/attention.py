"""A small causal self-attention language model in NumPy, with manual backpropagation.

Token and position embeddings pass through one masked attention head, a ReLU layer over each position's input
embedding and attention output, and a hierarchical softmax. With a single full-width head, the key and value
projections can be absorbed into the query and output matrices, so the embeddings serve directly as keys and values.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from martwright.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    segment_sums,
)
from martwright.llm.kernels import exp_in_place, product, row_sums, transposed_product
from martwright.llm.softmax_tree import BRANCHES, SoftmaxTree, TreePaths

SCORING_BATCH_TOKENS = 32_768
INITIAL_SCALE = 0.3
# Use a lower learning rate for layers shared by all tokens, since large updates can cause dead ReLUs.
SHARED_LEARNING_RATE_FACTOR = 0.25


class ContextWindows:
    """Sliding context windows over texts that each end with the boundary token, which is also used for left padding.

    The last ``stride`` positions of a window each predict the next token; earlier positions only provide context.
    Windows therefore overlap when ``stride < context``, and every token is predicted exactly once.
    """

    def __init__(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        context: int,
        stride: int,
        boundary_id: int,
    ):
        lengths = np.diff(offsets)
        left_pad = context - stride + 1
        window_counts = -(-lengths // stride)
        padded_offsets = lengths_to_offsets(left_pad + window_counts * stride)
        self._tape = np.full(padded_offsets[-1], boundary_id, ids.dtype)
        for dest, start, stop in zip(
            (padded_offsets + left_pad).tolist(), offsets.tolist(), offsets[1:].tolist()
        ):
            self._tape[dest : dest + stop - start] = ids[start:stop]
        window_offsets = (
            concat_ranges(np.zeros_like(window_counts), window_counts) * stride
        )
        self._starts = np.repeat(padded_offsets[:-1], window_counts) + window_offsets
        self._remaining = np.repeat(lengths, window_counts) - window_offsets
        self._context, self._stride = context, stride

    def __len__(self) -> int:
        return len(self._starts)

    def batch(self, window_idx: np.ndarray | slice) -> Batch:
        tokens = sliding_window_view(self._tape, self._context + 1)[
            self._starts[window_idx]
        ]
        target_idx = np.flatnonzero(
            np.arange(self._stride) < self._remaining[window_idx, None]
        )
        return Batch(
            tokens[:, :-1].copy(),
            self._stride,
            target_idx,
            tokens[:, -self._stride :].take(target_idx),
        )


class Batch(NamedTuple):
    """Input windows. ``predicting`` holds flat indices of positions with targets among each one's last ``stride``."""

    inputs: np.ndarray
    stride: int
    predicting: np.ndarray
    targets: np.ndarray


class Layers(NamedTuple):
    """Per-layer views over consecutive row ranges of the parameter matrix."""

    positions: np.ndarray
    query: np.ndarray
    from_own: np.ndarray
    from_attended: np.ndarray
    embeddings: np.ndarray
    branches: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Language model with all weights in one matrix for sparse row updates. The last ID is the boundary token."""

    tree: SoftmaxTree
    context: int
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, token_counts: np.ndarray, width: int, context: int, seed: int = 0
    ) -> AttentionModel:
        """Initialize to the unigram distribution. The last hidden unit is a bias whose weights are the log priors."""
        tree = SoftmaxTree(token_counts)
        num_rows = context + 3 * width + len(token_counts) + tree.log_priors.size
        noise = np.random.default_rng(seed).standard_normal(
            (num_rows, width), np.float32
        )
        model = cls(tree, context, INITIAL_SCALE * noise)
        model.layers.branches[:] = 0
        model.layers.branches[:, -1] = tree.log_priors.ravel()
        return model

    @property
    def boundary(self) -> int:
        return len(self.tree.leaves) - 1

    @property
    def layers(self) -> Layers:
        width = self.parameters.shape[1]
        offsets = accumulate(
            [
                0,
                self.context,
                width,
                width,
                width,
                self.boundary + 1,
                self.tree.log_priors.size,
            ]
        )
        return Layers(
            *(self.parameters[start:stop] for start, stop in pairwise(offsets))
        )

    def log_probabilities(
        self, ids: np.ndarray, offsets: np.ndarray, stride: int
    ) -> np.ndarray:
        """Return each token's natural log probability given at least ``context - stride + 1`` preceding tokens."""
        windows = ContextWindows(ids, offsets, self.context, stride, self.boundary)
        step = -(-SCORING_BATCH_TOKENS // stride)
        batches = (
            windows.batch(slice(start, start + step))
            for start in range(0, len(windows), step)
        )
        return np.concatenate(
            [ForwardPass(self, batch).choices.log_probabilities() for batch in batches]
        )

    def text_scores(
        self, ids: np.ndarray, offsets: np.ndarray, stride: int
    ) -> np.ndarray:
        """Return the log10 probability of each text."""
        return segment_sums(
            self.log_probabilities(ids, offsets, stride), offsets
        ) / np.log(10)

    def trained(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        batch_tokens: int,
        rate: float,
        seed: int,
    ) -> AttentionModel:
        """Return a copy of the model trained for one shuffled epoch with row-wise Adagrad."""
        model = replace(self, parameters=self.parameters.copy())
        grad_sq = np.ones(len(self.parameters), np.float32)
        learning_rates = np.full(len(self.parameters), rate, np.float32)
        learning_rates[
            : -len(self.layers.embeddings) - len(self.layers.branches)
        ] *= SHARED_LEARNING_RATE_FACTOR
        windows = ContextWindows(
            ids, offsets, self.context, self.context, self.boundary
        )
        order = np.random.default_rng(seed).permutation(len(windows))
        step = -(-batch_tokens // self.context)
        for start in range(0, len(order), step):
            rows, gradient = ForwardPass(
                model, windows.batch(order[start : start + step])
            ).gradient()
            grad_sq[rows] = row_grad_sq = (
                grad_sq.take(rows) + row_sums(gradient * gradient) / gradient.shape[1]
            )
            gradient *= (learning_rates.take(rows) / np.sqrt(row_grad_sq))[:, None]
            model.parameters[rows] = model.parameters.take(rows, axis=0) - gradient
        return model


class ForwardPass:
    """Forward pass over one batch, caching the activations needed for backpropagation."""

    def __init__(self, model: AttentionModel, batch: Batch):
        self._layers, self._batch = model.layers, batch
        layers = self._layers
        width = model.parameters.shape[1]
        causal_mask = np.tri(model.context, dtype=model.parameters.dtype)[
            -batch.stride :
        ]

        self._embedded = layers.embeddings.take(batch.inputs, axis=0)
        self._embedded += layers.positions
        self._own = self._embedded[:, -batch.stride :].reshape(-1, width)
        self._scaled_query = layers.query * width**-0.5
        self._queries = product(self._own, self._scaled_query).reshape(
            -1, batch.stride, width
        )
        self._keys = self._embedded.mT.copy()
        self._attention = exp_in_place(self._queries @ self._keys)
        self._attention *= causal_mask
        self._attention *= 1 / row_sums(self._attention)[..., None]
        self._attended = (self._attention @ self._embedded).reshape(-1, width)

        hidden = product(self._own, layers.from_own)
        hidden += product(self._attended, layers.from_attended)
        self._hidden = hidden.clip(0, np.inf, out=hidden)
        hidden[:, -1] = 1
        branches = layers.branches.reshape(-1, BRANCHES, width)
        self.choices = TreePaths(
            model.tree, branches, hidden, batch.predicting, batch.targets
        )

    def gradient(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the batch's negative log-likelihood as (parameter row indices, gradients)."""
        layers = self._layers
        batch = self._batch
        width = self._own.shape[1]
        grad_hidden, grad_branches = self.choices.gradients()
        grad_hidden *= self._hidden > 0
        grad_hidden[:, -1] = 0

        grad_attended = product(grad_hidden, layers.from_attended.T).reshape(
            self._queries.shape
        )
        grad_logits = grad_attended @ self._keys
        grad_logits -= row_sums(grad_logits * self._attention)[..., None]
        grad_logits *= self._attention
        grad_queries = (grad_logits @ self._embedded).reshape(-1, width)
        grad_embedded = self._attention.mT @ grad_attended
        grad_embedded += grad_logits.mT @ self._queries
        for grad_output, weights in (
            (grad_hidden, layers.from_own),
            (grad_queries, self._scaled_query),
        ):
            grad_embedded[:, -batch.stride :] += product(
                grad_output, weights.T
            ).reshape(self._queries.shape)

        grad_query_weights = transposed_product(self._own, grad_queries) * width**-0.5
        grad_hidden_weights = [
            transposed_product(inputs, grad_hidden)
            for inputs in (self._own, self._attended)
        ]
        grad_shared = np.vstack(
            [grad_embedded.sum(axis=0), grad_query_weights, *grad_hidden_weights]
        )
        tokens, grad_tokens = _sum_by_token(
            batch.inputs.ravel(), grad_embedded.reshape(-1, width)
        )
        branch_rows = (
            len(layers.embeddings)
            + (self.choices.nodes[:, None] * BRANCHES + np.arange(BRANCHES)).ravel()
        )
        rows = np.concatenate(
            [
                np.arange(len(grad_shared)),
                len(grad_shared) + tokens,
                len(grad_shared) + branch_rows,
            ]
        )
        return rows, np.concatenate([grad_shared, grad_tokens, grad_branches])


def _sum_by_token(
    tokens: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(tokens, kind="stable")
    starts = run_bounds(tokens.take(order))[:-1]
    return tokens[order[starts]].astype(np.int64), np.add.reduceat(
        values.take(order, axis=0), starts
    )
