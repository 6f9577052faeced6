"""Token graph construction for a skip-chain conditional random field (CRF)."""

from collections.abc import Sequence

import numpy as np

from quayside.llm.batches import concat_ranges
from quayside.llm.hashing import HASH_MULTIPLIER, TokenizedTexts, mix64, window_hashes

Span = tuple[str, int, int]

# Separators allowed between two words of the same entity, and the lower bounds of the word length bins.
JOINERS = np.array([ord(character) for character in " -'’_"])
LENGTH_BINS = np.array([2, 3, 4, 5, 8, 13, 20])
LOWER, CAPITALIZED, UPPER, MIXED_CASE, NUMBER, LETTERS_AND_DIGITS, GIVEN_NAME, TITLE = (
    range(1, 9)
)
LOWER_GIVEN_NAME, LOWER_TITLE = range(9, 11)

# Titles and common given names in English, German, French and Spanish.
TITLES = (
    "Mr. Mrs. Ms. Dr. Prof. Herr Frau Mme Monsieur Madame Sr. Sra. Señor Señora".split()
)
GIVEN_NAMES = """
    Alice Ana Andrew Anna Barbara Camille Carlos Carmen Claire Daniel David Elena Elizabeth Emily Emma Hans Isabel
    James Jane Javier Jean Jennifer John Jorge José Juan Julia Jürgen Karl Laura Linda Lucía Luis Lukas Maria María
    Marie Mary Michael Miguel Nicolas Olivia Patricia Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan
    Susan Thomas Ursula William
""".split()
# Cue phrases that precede a name, and the maximum number of words in that name.
NAME_CUES = "name is,name ist,ich heiße,m'appelle,me llamo,dear,signed by,written by,contact,name,regards".split(
    ","
)
NAME_WORDS = 3
IS_CASELESS = np.array(
    [
        chr(code).isalnum() and chr(code).lower() == chr(code).upper()
        for code in range(1 << 16)
    ]
)


class TokenGraph:
    """A graph of candidate PII tokens (``nodes``) with their ``features``, chain edges and skip edges.

    A lowercase word is a node if it follows ``=``, ``:``, a title, a cue phrase or a given name, is itself a given
    name, or shares a stem with another node in the same text. Words in caseless scripts are always nodes. Other
    lowercase words only serve as context features. ``chain`` connects adjacent nodes. ``skip`` connects a word's most
    informative mention in a text, such as the first after a title, to its other mentions, ignoring case and a
    trailing "s". Words inside each text's ``excluded_spans`` are omitted. Edges and features never cross texts.
    """

    def __init__(self, texts: list[str], excluded_spans: Sequence[Sequence[Span]]):
        self.words = words = TokenizedTexts(texts)
        self._shapes = _shapes(words)
        is_candidate = (self._shapes != LOWER) | IS_CASELESS[words.folded[words.starts]]
        is_candidate[_find_assigned_values(words)] = True
        is_candidate[_find_name_candidates(words)] = True
        is_included = np.ones(len(is_candidate), bool)
        is_included[self.words_in(excluded_spans)[0]] = False
        text_indices = np.repeat(np.arange(len(texts)), np.diff(words.first))
        stem_hashes = words.hash_between(
            words.starts, words.ends - (words.folded[words.ends - 1] == ord("s"))
        )
        distinct_stems, self._stems = np.unique(
            stem_hashes + text_indices.astype(np.uint64), return_inverse=True
        )
        has_node = np.zeros(len(distinct_stems), bool)
        has_node[self._stems[is_candidate & is_included]] = True
        self.nodes = np.flatnonzero(has_node[self._stems] & is_included)
        self.texts = text_indices[self.nodes]
        self.features = self._features()
        self.chain = self._chain_edges()
        self.skip = self._skip_edges()

    def words_in(
        self, spans: Sequence[Sequence[Span]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the words that overlap each text's spans, and the span type for each word."""
        offset_spans = [
            (offset, span)
            for offset, text_spans in zip(self.words.text_starts, spans)
            for span in text_spans
        ]
        first_words = np.searchsorted(
            self.words.ends,
            [offset + start for offset, (_, start, _) in offset_spans],
            side="right",
        )
        counts = (
            np.searchsorted(
                self.words.starts,
                [offset + end for offset, (_, _, end) in offset_spans],
            )
            - first_words
        ).clip(0)
        return concat_ranges(first_words, counts), np.repeat(
            [pii_type for _, (pii_type, _, _) in offset_spans], counts
        )

    def _features(self) -> np.ndarray:
        """Compute a 64-bit feature hash for each feature template and node."""
        word, prev_word, second_prev_word, next_word = (
            self._near(self.words.hashes, offset) for offset in (0, -1, -2, 1)
        )
        shape, prev_shape, next_shape = (
            self._near(self._shapes, offset) for offset in (0, -1, 1)
        )
        starts = self.words.starts[self.nodes]
        ends = self.words.ends[self.nodes]
        gap_before = self._gap(
            self._near(self.words.ends, -1, self.words.text_starts[self.texts] - 1),
            starts,
        )
        gap_after = self._gap(
            ends,
            self._near(self.words.starts, 1, self.words.text_starts[self.texts + 1]),
        )
        templates = (
            (shape,),
            (
                shape,
                np.searchsorted(LENGTH_BINS, ends - starts, side="right")
                * (shape >= MIXED_CASE),
            ),
            (word,),
            (prev_word,),
            (prev_word, shape),
            (second_prev_word, prev_word),
            (next_word,),
            (gap_before, shape),
            (gap_after, shape),
            (prev_shape, gap_before, shape),
            (shape, gap_after, next_shape),
        )
        keys = np.empty((len(templates), len(self.nodes)), np.uint64)
        for index, template in enumerate(templates):
            keys[index] = index + 1
            for component in template:
                keys[index] = mix64(
                    keys[index] * np.uint64(HASH_MULTIPLIER)
                    + component.astype(np.uint64)
                )
        return keys.view(np.int64)

    def _near(
        self, values: np.ndarray, offset: int, default: np.ndarray | int = 0
    ) -> np.ndarray:
        indices = self.nodes + offset
        in_bounds = (indices >= self.words.first[self.texts]) & (
            indices < self.words.first[self.texts + 1]
        )
        return np.where(in_bounds, values.take(indices, mode="clip"), default)

    def _gap(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack the first two characters and the last character between two words into an integer."""
        positions = (starts, np.minimum(starts + 1, ends - 1), ends - 1)
        return sum(
            self.words.characters[position].astype(np.int64) << 21 * i
            for i, position in enumerate(positions)
        )

    def _chain_edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Build edges between adjacent nodes.

        Identical neighbours only get skip edges. With both edge types, a run of one word would reinforce its own label.
        """
        ends = self.words.ends[self.nodes[:-1]]
        starts = self.words.starts[self.nodes[1:]]
        is_different = np.diff(self.words.hashes[self.nodes]) != 0
        is_adjacent = (starts == ends) | (
            (starts == ends + 1) & np.isin(self.words.characters[ends], JOINERS)
        )
        is_lower = np.isin(
            self._shapes[self.nodes], (LOWER, LOWER_GIVEN_NAME, LOWER_TITLE)
        )
        left = np.flatnonzero(
            is_adjacent & is_different & (is_lower[:-1] == is_lower[1:])
        )
        return left, left + 1

    def _skip_edges(self) -> tuple[np.ndarray, np.ndarray]:
        starts = self.words.starts[self.nodes]
        ends = self.words.ends[self.nodes]
        context_scores = 2 * np.isin(
            self._near(self._shapes, -1),
            (GIVEN_NAME, TITLE, LOWER_GIVEN_NAME, LOWER_TITLE),
        )
        context_scores[self.chain[1]] += 1
        mentions = np.argsort(-context_scores, kind="stable")
        mentions = mentions[(ends - starts)[mentions] > 1]
        stem_ids = self._stems[self.nodes[mentions]]
        _, first_indices, group_ids = np.unique(
            stem_ids, return_index=True, return_inverse=True
        )
        is_secondary = mentions[first_indices[group_ids]] != mentions
        return mentions[first_indices[group_ids]][is_secondary], mentions[is_secondary]


def _shapes(words: TokenizedTexts) -> np.ndarray:
    def count_per_word(char_mask: np.ndarray) -> np.ndarray:
        word_indices = (
            np.searchsorted(words.starts, np.flatnonzero(char_mask), side="right") - 1
        )
        return np.bincount(word_indices, minlength=len(words.starts))

    is_upper = (words.folded != words.characters) & (words.folded != 0)
    upper_counts = count_per_word(is_upper)
    digit_counts = count_per_word(
        (words.folded >= ord("0")) & (words.folded <= ord("9"))
    )
    lengths = words.ends - words.starts
    conditions = {
        NUMBER: digit_counts == lengths,
        LETTERS_AND_DIGITS: digit_counts > 0,
        LOWER: upper_counts == 0,
        CAPITALIZED: is_upper[words.starts]
        & ((upper_counts == 1) | (3 * upper_counts <= lengths)),
        UPPER: upper_counts == lengths,
    }
    shapes = np.select(list(conditions.values()), list(conditions), MIXED_CASE)
    capitalized = np.flatnonzero(shapes == CAPITALIZED)
    for shape, lexicon in ((GIVEN_NAME, GIVEN_NAMES), (TITLE, TITLES)):
        shapes[
            capitalized[
                np.isin(words.hashes[capitalized], TokenizedTexts(lexicon).hashes)
            ]
        ] = shape
    for shape, lexicon in ((LOWER_GIVEN_NAME, GIVEN_NAMES), (LOWER_TITLE, TITLES)):
        shapes[
            (shapes == LOWER) & np.isin(words.hashes, TokenizedTexts(lexicon).hashes)
        ] = shape
    return shapes


def _find_name_candidates(words: TokenizedTexts) -> np.ndarray:
    """Find given names (ignoring case) and possible names after a given name, title or cue in the same text."""
    phrases = TokenizedTexts([*GIVEN_NAMES, *TITLES, *NAME_CUES])
    candidates = []
    phrase_lengths = np.diff(phrases.first)
    is_joined = (np.roll(words.starts, -1) == words.ends + 1) & np.isin(
        words.characters[words.ends], JOINERS
    )
    for length in np.unique(phrase_lengths).tolist():
        phrase_hashes = window_hashes(phrases.hashes, length)[
            phrases.first[:-1][phrase_lengths == length]
        ]
        starts = np.flatnonzero(
            np.isin(window_hashes(words.hashes, length), phrase_hashes)
        )
        num_remaining = words.first[words.text_of(starts) + 1] - starts - length
        next_words = (starts + length)[num_remaining > 0]
        for _ in range(NAME_WORDS):
            candidates.append(next_words)
            next_words = next_words[is_joined[next_words]] + 1
        candidates.append(
            starts[np.isin(words.hashes[starts], phrases.hashes[: len(GIVEN_NAMES)])]
        )
    return np.concatenate(candidates)


def _find_assigned_values(words: TokenizedTexts) -> np.ndarray:
    """Return the index of the first word after each ``=`` or ``:`` in the same text."""
    delimiter_positions = np.flatnonzero(
        (words.characters == ord("=")) | (words.characters == ord(":"))
    )
    next_words = np.searchsorted(words.starts, delimiter_positions)
    return next_words[
        next_words
        < words.first[
            np.searchsorted(words.text_starts, delimiter_positions, side="right")
        ]
    ]
