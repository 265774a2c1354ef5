"""A skip-chain conditional random field, based on Sutton and McCallum, "Collective Segmentation and Labeling of
Distant Entities in Information Extraction" (2004).

In addition to the linear chain of adjacent tokens, skip edges connect distant mentions of the same word. These
create cycles, so marginals are approximated with loopy belief propagation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

BATCH_NODES = 1 << 14

_SKIP_EDGE_TYPE = 1


class Graph(NamedTuple):
    """A token graph: a `text` index and a column of feature hashes per node, and two rows of endpoints per edge type."""

    text: np.ndarray
    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray
    recased: np.ndarray

    @property
    def edges(self) -> tuple[np.ndarray, ...]:
        return self.chain, self.skip, self.recased


@dataclass(frozen=True)
class SkipChainModel:
    """A fitted CRF: the labels' log `prior`, feature `weights`, and pairwise log potentials (`pairs`) per edge type."""

    features: pd.Index
    prior: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray
    passes: int

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label (row) at each node (column)."""
        scores = self.prior + _node_scores(
            self.weights, _lookup_feature_indices(self.features, graph)
        )
        return propagate_beliefs(scores, graph.edges, self.pairs, self.passes)[0]


def fit_skip_chain(
    graph: Graph,
    labels: np.ndarray,
    label_count: int,
    min_steps: int = 100,
    passes: int = 5,
    l2_penalty: float = 0.2,
    min_doc_freq: int = 4,
    epochs: int = 15,
) -> SkipChainModel:
    """Fit the CRF by maximising the L2-regularised conditional likelihood of `labels`, using AdaGrad with momentum.

    Each step trains on one batch of whole texts. Training runs for `min_steps` steps or `epochs` epochs, whichever
    is longer.

    Features in fewer than `min_doc_freq` texts are dropped to avoid overfitting to the names in the training data.
    """
    hashes = pd.Index(
        np.unique(
            np.concatenate(
                [
                    _find_frequent_features(row, graph.text, min_doc_freq)
                    for row in graph.features
                ]
            )
        )
    )
    one_hot_labels = np.eye(label_count)[:, labels]
    batches = list(
        _iter_batches(graph, _lookup_feature_indices(hashes, graph), one_hot_labels)
    )

    weights = np.zeros((label_count, len(hashes) + 1))
    pair_weights = np.zeros((len(graph.edges), label_count, label_count))
    accumulators = [np.ones(weights.shape), np.ones(pair_weights.shape)]
    velocities = [np.zeros(weights.shape), np.zeros(pair_weights.shape)]
    # Labels are highly imbalanced. With a uniform prior, the large initial gradients would stall later AdaGrad steps.
    prior = np.log(one_hot_labels.sum(axis=1, keepdims=True) + 1).astype(np.float32)
    for feature_ids, edges, targets, observed_pairs in islice(
        cycle(batches), max(min_steps, epochs * len(batches))
    ):
        scores = prior + _node_scores(weights.astype(np.float32), feature_ids)
        marginals, expected_pairs = propagate_beliefs(
            scores, edges, pair_weights, passes
        )
        errors = targets - marginals
        feature_grad = np.array(
            [
                sum(np.bincount(row, error, len(hashes) + 1) for row in feature_ids)
                for error in errors
            ]
        )
        feature_grad[:, 0] = 0
        pair_grad = observed_pairs - expected_pairs
        pair_grad[_SKIP_EDGE_TYPE] = (
            pair_grad[_SKIP_EDGE_TYPE] + pair_grad[_SKIP_EDGE_TYPE].T
        ) / 2
        for params, grad, accumulator, velocity in zip(
            (weights, pair_weights), (feature_grad, pair_grad), accumulators, velocities
        ):
            grad = grad - l2_penalty / len(batches) * params
            accumulator += grad**2
            velocity[:] = 0.8 * velocity + 0.3 * grad / np.sqrt(accumulator)
            params += velocity
    return SkipChainModel(
        hashes, prior, weights.astype(np.float32), pair_weights, passes
    )


def propagate_beliefs(
    scores: np.ndarray,
    edges: tuple[np.ndarray, ...],
    pair_weights: np.ndarray,
    passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run sum-product message passing and return node marginals and expected label-pair counts per edge type.

    Messages are updated synchronously, so evidence propagates one edge per pass. Mentions of a word are not
    independent evidence, so the odds that skip edges send to its first mention are averaged rather than multiplied.
    A single cue then counts regardless of the number of uncued mentions, and repetition alone adds no evidence.
    """
    potentials = np.exp(pair_weights).astype(scores.dtype)
    # Per edge type, the messages to the earlier and later endpoints, stored as odds relative to the first label.
    messages = [
        np.ones((2, len(scores) - 1, endpoints.shape[1]), scores.dtype)
        for endpoints in edges
    ]
    group_ids, first_mentions = pd.factorize(edges[_SKIP_EDGE_TYPE][0])
    group_sizes = np.bincount(group_ids)
    beliefs = _softmax(scores)
    for _ in range(passes):
        log_beliefs = scores.copy()
        for edge_type, (endpoints, potential, edge_messages) in enumerate(
            zip(edges, potentials, messages)
        ):
            earlier, later = _compute_cavity_beliefs(beliefs, endpoints, edge_messages)
            for odds, raw_message in zip(
                edge_messages, (potential @ later, potential.T @ earlier)
            ):
                np.divide(raw_message[1:], raw_message[0], out=odds)
            for log_belief, backward, forward in zip(log_beliefs[1:], *edge_messages):
                np.add.at(log_belief, endpoints[1], np.log(forward))
                if edge_type == _SKIP_EDGE_TYPE:
                    means, backward[:] = _average_odds_by_group(
                        backward, group_ids, group_sizes
                    )
                    log_belief[first_mentions] += np.log(means)
                else:
                    np.add.at(log_belief, endpoints[0], np.log(backward))
        beliefs = _softmax(log_beliefs)

    expected_pairs = []
    for endpoints, potential, edge_messages in zip(edges, potentials, messages):
        earlier, later = _compute_cavity_beliefs(beliefs, endpoints, edge_messages)
        expected_pairs.append(
            earlier / (earlier * (potential @ later)).sum(axis=0) @ later.T * potential
        )
    return beliefs, np.array(expected_pairs)


def _average_odds_by_group(
    odds: np.ndarray, group_ids: np.ndarray, group_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's mean odds and, for each member, the ratio of that mean to the leave-one-out mean."""
    sums = np.bincount(group_ids, odds, len(group_sizes))
    means = sums / group_sizes
    is_singleton = group_sizes == 1
    # The epsilon prevents floating-point cancellation to zero when one member dominates the sum.
    leave_one_out_sums = (sums * (1 + 1e-15) + is_singleton).take(group_ids) - odds
    return (
        means,
        (means * (group_sizes - 1 + is_singleton)).take(group_ids) / leave_one_out_sums,
    )


def _compute_cavity_beliefs(
    beliefs: np.ndarray, endpoints: np.ndarray, messages: np.ndarray
) -> list[np.ndarray]:
    """Return the unnormalised beliefs at both endpoints of each edge, excluding that edge's own message."""
    cavity_beliefs = [beliefs.take(nodes, axis=1) for nodes in endpoints]
    for belief, odds in zip(cavity_beliefs, messages):
        belief[1:] /= odds
    return cavity_beliefs


def _iter_batches(
    graph: Graph, feature_ids: np.ndarray, one_hot_labels: np.ndarray
) -> Iterator[tuple]:
    """Yield similarly sized batches of whole texts as (feature indices, edges, targets, observed label-pair counts)."""
    n_nodes = len(graph.text)
    split_points = np.linspace(
        0, n_nodes, -(-n_nodes // BATCH_NODES), endpoint=False, dtype=int
    )
    for start, end in pairwise(
        [*np.unique(np.searchsorted(graph.text, graph.text[split_points])), n_nodes]
    ):
        edges = tuple(
            nodes.compress((start <= nodes[0]) & (nodes[0] < end), axis=1) - start
            for nodes in graph.edges
        )
        targets = one_hot_labels[:, start:end].copy()
        yield feature_ids[:, start:end], edges, targets, np.array(
            [targets[:, src] @ targets[:, dst].T for src, dst in edges]
        )


def _find_frequent_features(
    features: np.ndarray, text_ids: np.ndarray, min_doc_freq: int
) -> np.ndarray:
    doc_freq = (
        pd.DataFrame({"feature": features, "text": text_ids})
        .drop_duplicates()["feature"]
        .value_counts()
    )
    return doc_freq.index[doc_freq >= min_doc_freq].to_numpy()


def _lookup_feature_indices(features: pd.Index, graph: Graph) -> np.ndarray:
    """Return the weight column index of each node feature. Unknown features map to column 0, which is all zeros."""
    return (
        features.get_indexer(graph.features.ravel()).reshape(graph.features.shape) + 1
    )


def _node_scores(weights: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
    weights_by_feature = weights.T.copy()
    return sum(weights_by_feature.take(row, axis=0) for row in feature_ids).T.copy()


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
