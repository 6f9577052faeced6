"""Collinear chaining of seed matches between two texts in O(n log n) with a Fenwick tree (Abouelhoda and Ohlebusch)."""

from collections.abc import Iterator, Sequence
from itertools import groupby
from math import inf
from typing import NamedTuple

import numpy as np

# Gap penalty per character: one matched character offsets a gap of ten characters in both texts.
GAP_COST = 0.05


class Match(NamedTuple):
    start: int
    source_start: int
    length: int


def compute_chain_scores(
    matches: Sequence[tuple[int, int, int]],
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and the index of its predecessor (-1 if none).

    ``matches`` must be sorted by start ascending, then source start descending. A chain is increasing in both texts.
    Its score is the total match length minus ``GAP_COST`` times the distance between match starts in each text. The
    penalty separates into one term per match, so finding the best predecessor is a prefix maximum query.

    The Fenwick tree stores the maximum (score, match index) before each source start. Queries and updates are inlined
    because function call overhead would dominate the runtime.
    """
    source_ranks = {
        pos: rank for rank, pos in enumerate(sorted({pos for _, pos, _ in matches}))
    }
    sentinel, size = (-inf, -1), len(source_ranks)
    tree = [sentinel] * (size + 1)
    scores = []
    predecessors = []
    for idx, (start, source_start, length) in enumerate(matches):
        best = sentinel
        node = source_ranks[source_start]
        penalty = GAP_COST * (start + source_start)
        while node:
            if tree[node] > best:
                best = tree[node]
            node &= node - 1
        score, predecessor = (
            (length + (best[0] - penalty), best[1])
            if best[0] > penalty
            else (length, -1)
        )
        scores.append(score)
        predecessors.append(predecessor)
        entry = (score + penalty, idx)
        node = source_ranks[source_start] + 1
        while node <= size and tree[node] < entry:
            tree[node] = entry
            node += node & -node
    return scores, predecessors


def compute_chain_ranks(matches: Sequence[tuple[int, int, int]]) -> list[int]:
    """Assign each match the rank of the best chain containing it. Input is sorted as for ``compute_chain_scores``."""
    scores, predecessors = compute_chain_scores(matches)
    ranks = np.negative(scores).argsort(stable=True).argsort().tolist()
    for rank, predecessor in zip(reversed(ranks), reversed(predecessors)):
        if predecessor >= 0 and rank < ranks[predecessor]:
            ranks[predecessor] = rank
    return ranks


def extract_chains(matches: list[Match]) -> Iterator[list[Match]]:
    """Yield chains from best to worst. Each match belongs to exactly one chain."""
    matches = sorted(matches, key=lambda match: (match.start, -match.source_start))
    for _, chain in groupby(
        sorted(zip(compute_chain_ranks(matches), matches)), lambda ranked: ranked[0]
    ):
        yield [match for _, match in chain]
