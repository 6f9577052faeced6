"""Vectorised hashing of words and sliding windows. All arithmetic wraps around at 64 bits."""

import unicodedata

import numpy as np

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
HASH_MULTIPLIER_INVERSE = pow(HASH_MULTIPLIER, -1, 1 << 64)
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# Code point range from kana to the CJK unified ideographs, which are written without spaces between words.
FIRST_UNSPACED, LAST_UNSPACED = 0x3040, 0x9FFF


def _fold_case(character: str) -> int:
    is_word_char = character.isalnum() or unicodedata.category(character).startswith(
        "M"
    )
    return ord(character.lower()[0]) if is_word_char else 0


# Maps each Basic Multilingual Plane (BMP) code point to its lowercase form, or to 0 for word separators.
CASE_FOLD_TABLE = np.array(
    [_fold_case(chr(code)) for code in range(1 << 16)], np.uint16
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every input bit affects the whole hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values in O(log width) passes."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    values = values.astype(np.uint64, copy=False)
    hashes, current_width = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width]
            * np.uint64(pow(HASH_MULTIPLIER, current_width, 1 << 64))
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(HASH_MULTIPLIER) + values[current_width:]
            current_width += 1
    return mix64(hashes)


def minimizers(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the minima of sliding windows of ``width`` hashes, and the first window selecting each.

    Selection depends only on a window's content, so identical windows select the same offset wherever they occur.
    """
    if len(hashes) < width:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    minima = (hashes & ~LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    window_starts = np.concatenate(([0], np.flatnonzero(minima[1:] != minima[:-1]) + 1))
    return (minima[window_starts] & LOW_32_BITS_MASK).astype(np.int64), window_starts


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return one code point array with a newline around each text, and the start offsets plus a final end offset."""
    joined = "\n".join(["", *texts, ""])
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), np.cumsum(
        [1, *(len(text) + 1 for text in texts)]
    )


class TokenizedTexts:
    """A batch of texts tokenized into words (runs of BMP letters and digits) with case-insensitive hashes.

    Each Chinese or Japanese character is a separate word, since an unbroken run of them is a whole clause.
    ``starts`` and ``ends`` index into ``characters``. The words of text ``i`` are ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, texts: list[str]):
        self.characters, self.text_starts = to_code_points(texts)
        self.folded = CASE_FOLD_TABLE.take(self.characters, mode="clip")
        is_word_char = self.folded != 0
        is_joinable = is_word_char & (
            (self.folded < FIRST_UNSPACED) | (self.folded > LAST_UNSPACED)
        )
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        self.starts, self.ends = (
            np.flatnonzero(mask & is_boundary) + 1
            for mask in (is_word_char[1:], is_word_char[:-1])
        )
        self.first = np.searchsorted(self.starts, self.text_starts)
        self._powers = np.cumprod(np.full(len(self.folded), HASH_MULTIPLIER, np.uint64))
        self._sums = np.cumsum(self._powers * self.folded)
        self.hashes = self.hash_between(self.starts, self.ends)

    def hash_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return polynomial hashes of character ranges, scaled to be position-independent."""
        scale = self._powers[-starts] * np.uint64(
            pow(HASH_MULTIPLIER_INVERSE, len(self._powers), 1 << 64)
        )
        return mix64((self._sums[ends - 1] - self._sums[starts - 1]) * scale)

    def of_text(self, text_idx: int) -> slice:
        return slice(self.first[text_idx], self.first[text_idx + 1])

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def offsets(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of a text's words, relative to that text."""
        span = self.of_text(text_idx)
        text_start = self.text_starts[text_idx]
        return self.starts[span] - text_start, self.ends[span] - text_start

    def spelling(self, word_idx: int, count: int) -> bytes:
        """Return a collision-free comparison key for the ``count`` case-folded words starting at ``word_idx``."""
        bounds = zip(
            self.starts[word_idx : word_idx + count].tolist(),
            self.ends[word_idx : word_idx + count].tolist(),
        )
        return b"\0\0".join(self.folded[start:end].tobytes() for start, end in bounds)
