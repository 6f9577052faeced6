"""Word-level alignment of a seed chain using greedy X-drop extension (Zhang, Schwartz, Wagner and Miller, 2000)."""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import compress, count
from operator import ne
from typing import NamedTuple

import numpy as np

# X-drop threshold: an extension stops once its score drops below the best by the cost of this many edits.
X_DROP_EDITS = 5
# Maximum gap, in mismatched words, across which two alignments of the same chain are merged.
MAX_GAP_WORDS = 25
# Chunk size, in words, for scanning an exact match.
SLIDE_WORDS = 64


class Alignment(NamedTuple):
    """Aligned word ranges in a text and its source, differing by ``edits`` insertions, deletions and substitutions."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        num_words = max(self.end - self.start, self.source_end - self.source_start)
        return (num_words - self.edits) / num_words


def fast_isin(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    """Equivalent to ``np.isin``, but several times faster on the word hashes of a text."""
    lookup = np.sort(lookup)
    return (
        lookup.take(lookup.searchsorted(values), mode="clip") == values
        if len(lookup)
        else np.zeros(len(values), bool)
    )


def may_align(
    words: np.ndarray, source: np.ndarray, min_words: int, min_identity: float
) -> bool:
    """Return whether two texts may share a passage, with no false negatives.

    On each side of a shared passage, at least ``min_identity`` of the words must also occur on the other side.
    """
    return bool(find_candidate_sources(words, [source], min_words, min_identity))


def find_candidate_sources(
    words: np.ndarray, sources: list[np.ndarray], min_words: int, min_identity: float
) -> list[int]:
    """Return the indices of the sources that pass ``may_align``. The source-side check is vectorized across sources."""

    def find_window_ends(
        is_shared: np.ndarray, min_length: int, groups: np.ndarray | int = 0
    ) -> np.ndarray:
        deltas = is_shared - min_identity
        prefix_sums = np.cumsum(deltas) - groups * (len(deltas) + 1)
        end_sums = prefix_sums[min_length - 1 :]
        running_min = np.minimum.accumulate(prefix_sums - deltas)
        return (
            np.flatnonzero(end_sums - running_min[: len(end_sums)] > -1e-3)
            + min_length
            - 1
        )

    if not sources:
        return []
    source_indices = np.repeat(np.arange(len(sources)), list(map(len, sources)))
    ends = find_window_ends(
        fast_isin(np.concatenate(sources), words),
        max(int(min_words * min_identity), 1),
        source_indices,
    )
    candidates = np.flatnonzero(np.bincount(source_indices[ends])).tolist()
    return [
        idx
        for idx in candidates
        if len(find_window_ends(fast_isin(words, sources[idx]), min_words))
    ]


class Reading:
    """A directional view of two texts, with an upper bound on the score an extension can gain from each position.

    A word missing from the other text costs one edit in any alignment. No extension survives ``reach`` consecutive
    edits.
    """

    def __init__(self, words: Sequence, source: Sequence, min_identity: float):
        self.words = words
        self.source = source
        self.reward = max(1 - min_identity, 1e-9) / 2
        self.reach = _max_lookahead(min_identity)

    @cached_property
    def gains(self) -> tuple[list[float], list[float]]:
        return self._gains(self.words, self.source), self._gains(
            self.source, self.words
        )

    def is_blocked(self, pos: int, source_pos: int) -> bool:
        """Return whether an extension from these positions must terminate before reaching a matching word."""
        lookahead = set(self.words[pos : pos + self.reach])
        return lookahead.isdisjoint(self.source[source_pos : source_pos + self.reach])

    def slide(self, pos: int, source_pos: int, max_length: int) -> int:
        """Return the length of the exact match starting at these positions, up to ``max_length`` words."""
        for offset in range(0, max_length, SLIDE_WORDS):
            end = min(offset + SLIDE_WORDS, max_length)
            chunk = self.words[pos + offset : pos + end]
            source_chunk = self.source[source_pos + offset : source_pos + end]
            if (
                match_length := next(
                    compress(count(offset), map(ne, chunk, source_chunk)), end
                )
            ) < end:
                return match_length
        return max_length

    def _gains(self, words: Sequence, other_words: Sequence) -> list[float]:
        is_shared = np.fromiter(
            map(set(other_words).__contains__, words), bool, len(words)
        )
        prefix_sums = np.append(0, np.cumsum(is_shared + (2 * self.reward - 1)))
        return (
            np.maximum.accumulate(prefix_sums[::-1])[::-1] - prefix_sums + 1e-3
        ).tolist()


def build_directional_views(
    words: Sequence, source: Sequence, min_identity: float
) -> tuple[Reading, Reading]:
    """Return the backward and forward views of two texts, reusable across all chains between them."""
    return Reading(words[::-1], source[::-1], min_identity), Reading(
        words, source, min_identity
    )


def are_isolated_runs(
    words: np.ndarray, source: np.ndarray, runs: np.ndarray, min_identity: float
) -> np.ndarray:
    """Return a mask over exact-match runs (start, source start, length), True only if alignment cannot extend a run."""
    (starts, source_starts, lengths), lookahead = runs.T, _max_lookahead(min_identity)
    padding = np.zeros(lookahead, words.dtype)
    offsets = np.arange(lookahead)[:, None]
    words, source = np.concatenate([padding, words, padding]), np.concatenate(
        [padding + 1, source, padding + 1]
    )

    def may_extend(flank_offsets: np.ndarray) -> np.ndarray:
        return (
            words[starts + flank_offsets][:, None]
            == source[source_starts + flank_offsets]
        ).any(axis=(0, 1))

    return ~(may_extend(offsets) | may_extend(offsets + lookahead + lengths))


def align(
    words: Sequence,
    source: Sequence,
    anchors: Iterable[tuple[int, int]],
    min_identity: float,
    views: tuple[Reading, Reading] | None = None,
) -> Iterator[Alignment]:
    """Yield alignments with at least ``min_identity`` around ``anchors``, ascending pairs of matching positions."""
    backward, forward = views or build_directional_views(words, source, min_identity)
    prev = Alignment(0, 0, 0, 0, 0)
    size = len(words)
    source_size = len(source)
    for pos, source_pos in anchors:
        if pos < prev.end or source_pos < prev.source_end:
            continue
        remaining = size - pos
        source_remaining = source_size - source_pos
        left = _extend_alignment(
            backward,
            remaining,
            source_remaining,
            pos - prev.end,
            source_pos - prev.source_end,
        )
        right = _extend_alignment(forward, pos, source_pos, remaining, source_remaining)
        current = Alignment(
            pos - left[0],
            pos + right[0],
            source_pos - left[1],
            source_pos + right[1],
            left[2] + right[2],
        )
        gap = max(current.start - prev.end, current.source_start - prev.source_end)
        merged = prev._replace(
            end=current.end,
            source_end=current.source_end,
            edits=prev.edits + gap + current.edits,
        )
        if (
            prev.end > prev.start
            and gap <= MAX_GAP_WORDS
            and merged.identity >= min_identity
        ):
            current = merged
        elif prev.end > prev.start:
            yield prev
        prev = current
    if prev.end > prev.start:
        yield prev


def align_across_runs(
    words: Sequence,
    source: Sequence,
    runs: Iterable[tuple[int, int, int]],
    min_words: int,
    min_identity: float,
) -> Iterator[Alignment]:
    """Yield the longest passages that start and end on a chain's exact-match runs (start, source start, length).

    These can span clusters of edits that stop a greedy extension, provided the whole passage meets ``min_identity``.
    """
    start_points = []
    longest_by_start = {}
    end = 0
    source_end = 0
    edits = 0
    for start, source_start, length in runs:
        overlap = max(end - start, source_end - source_start, 0)
        if overlap >= length:
            continue
        start = start + overlap
        source_start = source_start + overlap
        length = length - overlap
        gap = (
            _edit_distance(words[end:start], source[source_end:source_start])
            if start_points
            else 0
        )
        if gap > MAX_GAP_WORDS:
            start_points = []
        end = start + length
        source_end = source_start + length
        edits = edits + gap
        start_points.append((start, source_start, edits))
        for first, source_first, prior_edits in start_points:
            alignment = Alignment(
                first, end, source_first, source_end, edits - prior_edits
            )
            if end - first >= min_words and alignment.identity >= min_identity:
                longest_by_start[first] = alignment
                break
    yield from longest_by_start.values()


def _max_lookahead(min_identity: float) -> int:
    return int(X_DROP_EDITS / max(min_identity, 1e-9) + 1e-3) + 2


def _edit_distance(words: Sequence, source: Sequence) -> int:
    """Compute the word-level Levenshtein distance, exiting early once it exceeds ``MAX_GAP_WORDS``.

    The table is filled row by row, with each row's insertions computed as a running minimum.
    """
    if abs(len(words) - len(source)) > MAX_GAP_WORDS:
        return MAX_GAP_WORDS + 1
    row = offsets = np.arange(len(source) + 1)
    source_words = np.array(source, object)
    for word in words:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (source_words != word))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
        if row[0] > MAX_GAP_WORDS and row.min() > MAX_GAP_WORDS:
            break
    return int(row[-1])


def _extend_alignment(
    view: Reading, start: int, source_start: int, length: int, source_length: int
) -> tuple[int, int, int]:
    """Return (length, source length, edits) of the best-scoring extension within the two ranges.

    An edit costs 1 and each word scores the allowed edit rate, so any extension that raises the score also meets the
    identity threshold. ``frontier`` maps each diagonal to the furthest position reached with the current edit count.
    The search stops as soon as no diagonal's upper bound exceeds the best score.
    """
    match_length = view.slide(start, source_start, min(length, source_length))
    if match_length == min(length, source_length) or view.is_blocked(
        start + match_length, source_start + match_length
    ):
        return match_length, match_length, 0
    words, source, reward, (gains, source_gains) = (
        view.words,
        view.source,
        view.reward,
        view.gains,
    )
    best = (0, 0, 0)
    best_score = 0.0
    frontier = {0: match_length}
    edits = 0
    while True:
        for diagonal, i in frontier.items():
            j = i - diagonal
            if i <= length and j <= source_length:
                if (
                    reward * (i + j)
                    - edits
                    + min(gains[start + i], source_gains[source_start + j])
                    > best_score
                ):
                    break
        else:
            return best
        next_frontier = {}
        for diagonal, i in frontier.items():
            j = i - diagonal
            if (
                i < length
                and j < source_length
                and words[start + i] == source[source_start + j]
            ):
                match_length = view.slide(
                    start + i, source_start + j, min(length - i, source_length - j)
                )
                i, j = i + match_length, j + match_length
            score = reward * (i + j) - edits
            if i > length or j > source_length or score < best_score - X_DROP_EDITS:
                continue
            if score > best_score:
                best, best_score = (i, j, edits), score
            for next_diagonal, next_i in (
                (diagonal, i + 1),
                (diagonal + 1, i + 1),
                (diagonal - 1, i),
            ):
                if next_frontier.get(next_diagonal, -1) < next_i:
                    next_frontier[next_diagonal] = next_i
        frontier, edits = next_frontier, edits + 1
