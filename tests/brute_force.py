"""Brute-force reference implementations for verifying the distributed operators."""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np


def group_by_key(pairs: Iterable[tuple]) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def compute_trimmed_band(values: list[float], min_size: int = 8) -> tuple:
    """Iteratively trim IQR outliers.

    Return the input count, inlier count, number of passes that removed values, and the inlier min, median and max.
    """
    inliers, passes = np.array(values), 0
    while len(inliers) >= min_size:
        q1, q3 = np.quantile(inliers, [0.25, 0.75])
        is_outlier = (
            np.maximum(q1 - 1.5 * (q3 - q1) - inliers, inliers - q3 - 1.5 * (q3 - q1))
            > inliers * 1e-6
        )
        if not is_outlier.any():
            break
        inliers, passes = inliers[~is_outlier], passes + 1
    return (
        len(values),
        len(inliers),
        passes,
        *np.quantile(inliers, [0, 0.5, 1]).tolist(),
    )


def find_connected_components(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [row]
        for col, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[col] + (source_char != target_char),
                    prev_costs[col + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]
