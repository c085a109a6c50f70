"""Tree-structured conditional random field with exact inference by sum-product message passing.

Trees are batched into a single forest and processed level by level.
"""

from dataclasses import dataclass, replace

import numpy as np

from orderloom.llm.descent import minimise_lbfgs

# Edge weights are few and have plenty of training data, so they need little regularisation.
_EDGE_WEIGHT_DECAY = 0.01


class Forest:
    """Trees stored as an array of parent indices. A root has depth 0 and is its own parent."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        by_depth = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            by_depth, np.flatnonzero(np.diff(depths[by_depth])) + 1
        )

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(np.int64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def sum_above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums = values.astype(np.int64)
        for level in self.levels:
            sums[level] += sums[self.parents[level]]
        return sums


@dataclass(frozen=True)
class Evidence:
    """Model input: a forest with each node's feature indices and parent edge type."""

    forest: Forest
    features: np.ndarray
    edge_kinds: np.ndarray


@dataclass(frozen=True)
class TreeCrf:
    """CRF with log potentials per (feature, state) and (edge type, parent state, child state).

    Siblings are highly correlated, so a small bias repeated across many of them would dominate all
    other evidence. When there are more than ``max_votes`` siblings, their messages to the parent
    are scaled to a total weight of ``max_votes``.
    """

    node_weights: np.ndarray
    edge_weights: np.ndarray
    max_votes: float = np.inf

    def marginals(self, evidence: Evidence) -> tuple[np.ndarray, np.ndarray]:
        """Return the node marginals and the pairwise (parent, child) marginals."""
        return _downward_pass(evidence.forest, np.exp(self._upward(evidence)))

    def fitted(
        self, evidence: Evidence, labels: np.ndarray, decay: float, steps: int
    ) -> "TreeCrf":
        """Fit a new model by L2-regularised maximum likelihood, starting from these weights."""
        decays = np.repeat(
            [decay, _EDGE_WEIGHT_DECAY],
            [self.node_weights.size, self.edge_weights.size],
        )

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = self.with_weights(weights).loss_and_gradient(
                evidence, labels
            )
            return loss + decays @ weights**2 / 2, gradient + decays * weights

        initial_weights = np.append(self.node_weights, self.edge_weights)
        return self.with_weights(minimise_lbfgs(objective, initial_weights, steps))

    def with_weights(self, weights: np.ndarray) -> "TreeCrf":
        """Return a copy using ``weights``, a flat array of node weights then edge weights."""
        node_weights, edge_weights = np.split(weights, [self.node_weights.size])
        return replace(
            self,
            node_weights=node_weights.reshape(self.node_weights.shape),
            edge_weights=edge_weights.reshape(self.edge_weights.shape),
        )

    def loss_and_gradient(
        self, evidence: Evidence, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient (expected minus observed counts)."""
        forest = evidence.forest
        log_conditionals = self._upward(evidence)
        loss = -log_conditionals[
            range(len(labels)), labels[forest.parents], labels
        ].sum()
        one_hot = np.eye(self.node_weights.shape[1])[labels]
        unary, pairwise = _downward_pass(
            forest, np.exp(log_conditionals), (one_hot, self._votes(forest))
        )
        pairwise -= one_hot[forest.parents, :, None] * one_hot[:, None, :]
        pairwise[forest.roots] = 0
        n_features = len(self.node_weights)
        node_grad = sum(
            _sum_by_key(column, unary - one_hot, n_features)
            for column in evidence.features.T
        )
        edge_grad = _sum_by_key(evidence.edge_kinds, pairwise, len(self.edge_weights))
        return loss, np.append(node_grad, edge_grad)

    def _upward(self, evidence: Evidence) -> np.ndarray:
        """Pass messages from the leaves to the roots, scoring each subtree per parent state.

        Returns log P(node state | parent state) for each node.
        """
        forest = evidence.forest
        message_weights = self._votes(evidence.forest)
        beliefs = sum(self.node_weights[column] for column in evidence.features.T)
        scores = self.edge_weights[evidence.edge_kinds]
        scores[forest.roots] = 0
        for level in reversed([forest.roots, *forest.levels]):
            joint = scores[level] + beliefs[level, None, :]
            messages = np.logaddexp.reduce(joint, axis=2)
            np.add.at(beliefs, forest.parents[level], message_weights[level] * messages)
            scores[level] = joint - messages[:, :, None]
        return scores

    def _votes(self, forest: Forest) -> np.ndarray:
        return np.minimum(
            self.max_votes / np.bincount(forest.parents)[forest.parents], 1
        )[:, None]


def _downward_pass(
    forest: Forest,
    conditionals: np.ndarray,
    supervision: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate marginals from the roots down, adding the evidence outside each subtree.

    During training, ``supervision`` holds the one-hot labels and the message weights. The parent
    error propagated to a child is then scaled by that child's message weight.
    """
    unary = conditionals[:, 0].copy()
    pairwise = np.zeros_like(conditionals)
    for level in forest.levels:
        parent_probs = unary[forest.parents[level]]
        if supervision is not None:
            one_hot = supervision[0][forest.parents[level]]
            message_weights = supervision[1][level]
            parent_probs = one_hot + message_weights * (parent_probs - one_hot)
        pairwise[level] = parent_probs[:, :, None] * conditionals[level]
        unary[level] = pairwise[level].sum(axis=1)
    return unary, pairwise


def _sum_by_key(keys: np.ndarray, values: np.ndarray, n_keys: int) -> np.ndarray:
    columns = values.reshape(len(keys), -1).T
    return np.column_stack([np.bincount(keys, column, n_keys) for column in columns])
