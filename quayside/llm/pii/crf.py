"""A skip-chain conditional random field (Sutton and McCallum, 2004), with loopy belief propagation.

Chain edges share one potential table, and skip edges share another that rewards matching labels. A repeated two-word
name creates a cycle, so marginals are approximated by synchronous message passing for a fixed number of rounds.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length, lit, pmod, xxhash64

from quayside.llm.columns import string_or_empty
from quayside.llm.pii.graph import TokenGraph, Span
from quayside.llm.pii.patterns import find_pattern_spans

LABELS = ("ordinary", "person", "address", "account", "secret")
MESSAGE_PASSING_ROUNDS = 6
# The rows of the two potential tables are stored alongside the feature weights, under these keys.
POTENTIAL_KEYS = np.arange(2 * len(LABELS))
WEIGHTS_SCHEMA = "key long, weights array<double>"

REGULARIZATION_STRENGTH = 0.1
LEARNING_RATE = 1.0
MOMENTUM = 0.85
SCALE_MEMORY = 0.999
# Training converges when every expected count is within this of the observed count, including the L2 penalty.
TOLERANCE = 1.0
# The learning rate decays by ``COOLING`` each step, so training stabilizes even if the messages oscillate.
COOLING, FROZEN_RATE = 0.995, 1e-4


class CRFModel(NamedTuple):
    """Per-label feature ``weights``, indexed by the sorted feature ``keys``."""

    keys: np.ndarray
    weights: np.ndarray

    def weights_of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros((len(keys), len(LABELS)), np.float32)
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return (
            self.weights.take(indices, axis=0) * (self.keys[indices] == keys)[:, None]
        )


def train(examples_df: DataFrame, shard_chars: int = 150_000) -> CRFModel:
    """Fit a model on rows of ``text`` and ``spans`` (kind, start, end). Kinds not in ``LABELS`` count as ordinary.

    Rows are deduplicated and hash-partitioned into shards of about ``shard_chars`` characters. Each task fits one
    shard, and the weights are averaged (Mann et al., 2009). A model trained on no examples detects nothing.
    """
    distinct_df = examples_df.select(
        string_or_empty("text").alias("text"), "spans"
    ).distinct()
    num_shards = (
        1 + (distinct_df.agg(F.sum(length("text"))).first()[0] or 0) // shard_chars
    )
    shards = distinct_df.withColumn(
        "shard", pmod(xxhash64("text"), lit(num_shards))
    ).groupBy("shard")
    mean_weights = array(
        *(F.sum(col("weights")[label]) / num_shards for label in range(len(LABELS)))
    )
    table = (
        shards.applyInArrow(_fit_shard, WEIGHTS_SCHEMA)
        .groupBy("key")
        .agg(mean_weights.alias("weights"))
        .toArrow()
        .sort_by("key")
    )
    weights = (
        table["weights"].combine_chunks().flatten().to_numpy().reshape(-1, len(LABELS))
    )
    return CRFModel(table["key"].to_numpy(), weights.astype(np.float32))


def tag(
    model: CRFModel, texts: list[str], excluded_spans: Sequence[Sequence[Span]]
) -> list[list[Span]]:
    """Return each text's entity spans outside its ``excluded_spans``, in ``LABELS`` order and then by position."""
    graph = TokenGraph(texts, excluded_spans)
    scores = sum(map(model.weights_of, graph.features))
    labels = propagate_beliefs(graph, scores.T, model.weights_of(POTENTIAL_KEYS))[
        0
    ].argmax(axis=0)
    left, right = graph.chain
    is_continuation = np.zeros(len(labels) + 1, bool)
    is_continuation[right] = labels[left] == labels[right]
    first_nodes, last_nodes = (
        np.flatnonzero((labels > 0) & ~mask)
        for mask in (is_continuation[:-1], is_continuation[1:])
    )
    spans = [[] for _ in texts]
    for label, first, last in sorted(zip(labels[first_nodes], first_nodes, last_nodes)):
        text_offset = graph.words.text_starts[graph.texts[first]]
        start = graph.words.starts[graph.nodes[first]] - text_offset
        end = graph.words.ends[graph.nodes[last]] - text_offset
        spans[graph.texts[first]].append((LABELS[label], int(start), int(end)))
    return spans


def propagate_beliefs(
    graph: TokenGraph, scores: np.ndarray, potentials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals by label and node, and the expected edge label-pair counts, shaped like ``potentials``."""
    edge_groups = [
        EdgeGroup(*edges, table)
        for edges, table in zip(
            (graph.chain, graph.skip), np.split(np.exp(potentials), 2)
        )
    ]
    beliefs = scores = np.ascontiguousarray(scores)
    for _ in range(MESSAGE_PASSING_ROUNDS):
        next_beliefs = scores.copy()
        for group in edge_groups:
            group.send(beliefs, next_beliefs)
        beliefs = next_beliefs
    return _softmax(beliefs), np.concatenate(
        [group.expected_pairs(beliefs) for group in edge_groups]
    )


class EdgeGroup:
    """Edges that share a potential table, with their latest log-space messages in each direction.

    Messages to the same left node are averaged, so many context-free mentions of a name cannot outweigh the mention
    that introduces it.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, table: np.ndarray):
        self.left = left
        self.right = right
        self.table = table
        self.shares = 1 / np.bincount(left)[left].astype(table.dtype)
        self.to_left = self.to_right = np.zeros((len(table), len(left)), table.dtype)

    def send(self, beliefs: np.ndarray, next_beliefs: np.ndarray) -> None:
        from_left, from_right = self._without_echo(beliefs)
        self.to_right, self.to_left = (
            np.log(self.table.T @ from_left),
            np.log(self.table @ from_right) * self.shares,
        )
        for label, label_beliefs in enumerate(next_beliefs):
            np.add.at(
                label_beliefs, self.right, self.to_right[label] - self.to_right[0]
            )
            np.add.at(label_beliefs, self.left, self.to_left[label] - self.to_left[0])

    def expected_pairs(self, beliefs: np.ndarray) -> np.ndarray:
        from_left, from_right = self._without_echo(beliefs)
        normalizers = (from_left * (self.table @ from_right)).sum(axis=0)
        return self.table * ((from_left / normalizers) @ from_right.T)

    def _without_echo(self, beliefs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cavity distributions: each endpoint's belief excluding the message from the other endpoint."""
        left = beliefs.take(self.left, axis=1)
        right = beliefs.take(self.right, axis=1)
        return _softmax(left - self.to_left), _softmax(right - self.to_right)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _fit_shard(shard: pa.Table) -> pa.Table:
    """Maximize the L2-regularized log-likelihood with Adam, using belief propagation for the expected counts."""
    shard = shard.sort_by("text")
    texts = shard["text"].to_pylist()
    graph = TokenGraph(texts, [find_pattern_spans(text) for text in texts])
    keys = np.union1d(graph.features, POTENTIAL_KEYS)
    feature_rows = np.searchsorted(keys, graph.features)
    potential_rows = np.searchsorted(keys, POTENTIAL_KEYS)
    skip_rows = potential_rows[len(LABELS) :]
    targets = np.eye(len(LABELS))[
        :, _get_node_labels(graph, shard["spans"].to_pylist())
    ]
    observed_pairs = np.concatenate(
        [
            targets[:, left] @ targets[:, right].T
            for left, right in (graph.chain, graph.skip)
        ]
    )

    weights, first_moment, second_moment = (
        np.zeros((len(keys), len(LABELS)), np.float32) for _ in range(3)
    )
    step, learning_rate = 0, LEARNING_RATE
    while learning_rate > FROZEN_RATE:
        marginals, expected_pairs = propagate_beliefs(
            graph,
            weights.take(feature_rows, axis=0).sum(axis=0).T,
            weights[potential_rows],
        )
        errors = (
            np.bincount(
                feature_rows.ravel(), np.tile(row, len(feature_rows)), len(keys)
            )
            for row in targets - marginals
        )
        gradient = np.stack(list(errors), axis=1) - REGULARIZATION_STRENGTH * weights
        gradient[potential_rows] += observed_pairs - expected_pairs
        # Tie the agreement weight across labels; otherwise repetition alone would cause a word to be tagged as a name.
        gradient[skip_rows] = np.eye(len(LABELS)) * gradient[skip_rows].trace()
        if np.abs(gradient).max() < TOLERANCE:
            break
        step = step + 1
        learning_rate = learning_rate * COOLING
        first_moment += (1 - MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - SCALE_MEMORY) * (gradient**2 - second_moment)
        weights += (
            learning_rate
            * first_moment
            / (np.sqrt(second_moment / (1 - SCALE_MEMORY**step)) + TOLERANCE)
        )
    return pa.table({"key": keys, "weights": weights.tolist()})


def _get_node_labels(graph: TokenGraph, spans: list[list[dict] | None]) -> np.ndarray:
    valid_spans = [
        [
            (s["kind"], s["start"], s["end"])
            for s in text_spans or ()
            if s and None not in s.values()
        ]
        for text_spans in spans
    ]
    word_indices, kinds = graph.words_in(
        [
            [span for span in text_spans if span[0] in LABELS]
            for text_spans in valid_spans
        ]
    )
    labels = np.zeros(len(graph.words.starts), np.int64)
    labels[word_indices] = [LABELS.index(kind) for kind in kinds]
    return labels[graph.nodes]
