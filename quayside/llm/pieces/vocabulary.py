"""SentencePiece vocabulary used by the lattice and the decoder."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from quayside.llm.batches import build_list_array, to_python_strings

SPACE, NO_CHARACTER = "▁", "\U0010ffff"
DEFAULT_MODEL = "piece_bpe_32k.model"
# Exclusive upper bound on the number of characters in a lattice word.
MAX_POSITIONS = 1 << 8
MAX_PIECES = 1_000_000


class Vocabulary:
    """A BPE model with byte fallback and no normalization, except a marker before the text and for each space."""

    def __init__(self, path: str | None = None):
        """Load the model from ``path``, defaulting to ``DEFAULT_MODEL`` in the ``$TOKENIZER_DIR`` directory."""
        self.model = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        processor = self.processor()
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        preserves_text = processor.normalize(" A  ﬁ\t") == "  A  ﬁ\t".replace(
            " ", SPACE
        )
        has_integer_scores = all(score.is_integer() for _, _, score in self.pieces())
        if not (
            preserves_text
            and has_integer_scores
            and all(processor.is_byte(self.byte_ids))
        ):
            raise ValueError(
                "Only byte-pair models with byte fallback and without normalisation are supported."
            )
        if len(processor) > MAX_PIECES:
            raise ValueError(
                f"A model may have at most {MAX_PIECES} pieces, since they are broadcast."
            )
        self._unknown = processor.unk_id()
        self._may_join, self._spellings = self._pairs_within_pieces(), self._spell_ids()

    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def pieces(self) -> Iterator[tuple[str, int, float]]:
        """Yield the text, id and score of each piece, skipping byte, control, unknown and unused pieces."""
        processor = self.processor()
        for i in range(len(processor)):
            if not (
                processor.IsByte(i)
                or processor.IsControl(i)
                or processor.IsUnknown(i)
                or processor.IsUnused(i)
            ):
                yield processor.IdToPiece(i), i, processor.GetScore(i)

    def piece_table(self) -> pa.Table:
        """Return each ``piece`` reachable by BPE, with its ``id`` and the ``merges`` that produce it.

        A merge is encoded as ``(rank * MAX_POSITIONS - end) * MAX_POSITIONS - boundary``, using the merged piece's
        score rank, its end position, and the boundary the merge removes. Higher values are applied first.
        """
        pieces = list(self.pieces())
        ranks = {
            score: rank
            for rank, score in enumerate(sorted({score for _, _, score in pieces}), 1)
        }
        priorities = {piece: ranks[score] * MAX_POSITIONS for piece, _, score in pieces}
        rows = (
            {
                "piece": piece,
                "id": piece_id,
                "merges": _compute_bpe_merges(piece, priorities),
            }
            for piece, piece_id, _ in pieces
        )
        schema = pa.schema(
            {"piece": pa.string(), "id": pa.int32(), "merges": pa.list_(pa.int64())}
        )
        return pa.Table.from_pylist(
            [row for row in rows if len(row["merges"]) == len(row["piece"]) - 1], schema
        )

    def spell(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Convert each list of ids to bytes, leaving space markers in place."""
        ids = token_ids.flatten().fill_null(self._unknown).to_numpy()
        pieces = self._spellings.take(
            np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        )
        return pc.binary_join(
            build_list_array(pieces, token_ids.value_lengths().fill_null(0).to_numpy()),
            b"",
        )

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        return [
            text.removeprefix(SPACE).replace(SPACE, " ")
            for text in to_python_strings(self.spell(token_ids))
        ]

    def split(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Pre-tokenize the texts, returning their words and the word count of each text.

        A text is split between any two bytes that are never adjacent in a piece, so words can be encoded independently.
        Space markers are inserted after splitting, as the marker shares its first byte with quotes that follow a comma.
        """
        prefixed_texts = [
            (" " + text.replace(SPACE, " ")).encode() if text else b"" for text in texts
        ]
        data = np.frombuffer(b"".join(prefixed_texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, prefixed_texts)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join.take(_byte_pairs(data))
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(word_offsets.astype(np.int32)), pa.py_buffer(data)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, *buffers
        ).dictionary_encode()
        escaped_words = pa.DictionaryArray.from_arrays(
            words.indices, pc.replace_substring(words.dictionary, " ", SPACE)
        )
        return escaped_words, np.diff(word_offsets.searchsorted(text_offsets))

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode words with the native SentencePiece encoder.

        The encoder adds a space marker at the start of its input, so each word is prefixed with an out-of-vocabulary
        sentinel character and the prefix ids are stripped afterwards.
        """
        prefix_ids, *encoded_words = self.processor().encode(
            [NO_CHARACTER + word for word in ["", *words]], num_threads=1
        )
        return [ids[len(prefix_ids) :] for ids in encoded_words]

    def _spell_ids(self) -> pa.BinaryArray:
        processor = self.processor()
        bytes_by_id = {piece_id: piece.encode() for piece, piece_id, _ in self.pieces()}
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        bytes_by_id[self._unknown] = processor.decode([self._unknown]).encode()
        return pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in range(len(processor))]
        )

    def _pairs_within_pieces(self) -> np.ndarray:
        is_mergeable = np.zeros((256, 256), bool)
        # Never split before a UTF-8 continuation byte. 0xFF never occurs in UTF-8, so it is a safe separator.
        is_mergeable[:, 0x80:0xC0] = True
        piece_bytes = b"\xff".join(
            piece.replace(SPACE, " ").encode() for piece, _, _ in self.pieces()
        )
        is_mergeable.flat[_byte_pairs(np.frombuffer(piece_bytes, np.uint8))] = True
        return is_mergeable.ravel()


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _compute_bpe_merges(piece: str, priorities: dict[str, int]) -> list[int]:
    """Return the merges that BPE applies when encoding the piece's text."""
    boundaries = list(range(len(piece) + 1))
    merges = []
    while candidates := [
        (priorities[piece[start:end]] - end) * MAX_POSITIONS - middle
        for start, middle, end in zip(boundaries, boundaries[1:], boundaries[2:])
        if piece[start:end] in priorities
    ]:
        merges.append(max(candidates))
        boundaries.remove(-merges[-1] % MAX_POSITIONS)
    return merges
