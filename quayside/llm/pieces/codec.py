"""Encode texts as SentencePiece token ids and decode them.

Each distinct word in the corpus is segmented by the lattice once. A bounded number of the most frequent words are
broadcast with their ids. The rest are joined to the texts that contain them. That join excludes the frequent words,
so it has no hot keys.
"""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    collect_set,
    flatten,
    floor,
    log2,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from quayside.llm.batches import (
    Batches,
    chunks,
    chunks_by_size,
    build_list_array,
    map_texts,
    to_python_strings,
)
from quayside.llm.columns import string_or_empty
from quayside.llm.pieces.lattice import segment_words
from quayside.llm.pieces.vocabulary import Vocabulary
from quayside.llm.storage import stored
from quayside.sources.scratch import release

# The Viterbi fold is quadratic in word length. Longer words, such as encoded files, use the native encoder instead.
MAX_LATTICE_BYTES = 96
# Each word expands to dozens of edges; the edges of this many words still fit in a task's memory.
WORDS_PER_TASK = 25_000
# Distinct words are looked up once per chunk, so larger chunks amortize the lookup better.
CHUNK_BYTES = 1 << 20
WORD_END = -1
ENCODED_SCHEMA = "doc_id long, n_tokens long, token_ids array<int>, round_trip boolean"


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, common_words: int = 250_000
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip`` for each row.

    The ids match the native encoder's, and ``round_trip`` is true if decoding them reproduces the text. A null or
    empty text has no ids. Every row is encoded in full, regardless of its id. ``common_words`` limits the broadcast
    size and does not affect the result.
    """
    text = make_valid_utf8(string_or_empty("text"))
    texts_df = docs_df.select(
        xxhash64(text).alias("route"), text.alias("text"), col("doc_id").cast("long")
    )

    partial_counts_df = texts_df.select("text").mapInArrow(
        partial(_count_words, vocabulary), "word string, uses long"
    )
    counts_df = stored(
        partial_counts_df.groupBy("word").agg(F.sum("uses").alias("uses")),
        "word-counts",
    )
    words_df = counts_df.select("word").repartition(
        1 + counts_df.count() // WORDS_PER_TASK, "word"
    )
    lexicon_df = stored(segment_words(words_df, vocabulary), "lexicon")
    common_df = lexicon_df.join(
        _select_most_frequent(counts_df, common_words), "word", "left_semi"
    )
    common = docs_df.sparkSession.sparkContext.broadcast(
        common_df.toArrow().combine_chunks()
    )
    release(counts_df)

    rare_words_df = texts_df.drop("doc_id").mapInArrow(
        partial(_extract_rare_words, vocabulary, common), "route long, word string"
    )
    # A word can be reconstructed from its ids, so only the ids are passed downstream, in one array per text.
    grouped = (
        rare_words_df.join(lexicon_df, "word").repartition("route").groupBy("route")
    )
    rare_ids_df = stored(
        grouped.agg(flatten(collect_set(array_append("ids", WORD_END))).alias("rare")),
        "rare-words",
    )
    release(lexicon_df)

    compressed_df = texts_df.withColumns(
        {"size": octet_length("text"), "text": map_texts(_compress, "text", "binary")}
    )
    return compressed_df.join(rare_ids_df, "route", "left").mapInArrow(
        partial(_assemble_encoded_docs, vocabulary, common), ENCODED_SCHEMA
    )


def decode_tokens(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode arrays of token ids to text. A null array decodes to an empty string.

    Control ids are dropped, null and out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 bytes become
    U+FFFD. This is the inverse of ``encode``, except that U+2581, the model's space marker, decodes to a space.
    """

    def decode(batch: pa.Array) -> pa.Array:
        row_slices = chunks_by_size(batch.value_lengths().fill_null(0), CHUNK_BYTES)
        return pa.array(
            [text for rows in row_slices for text in vocabulary.decode(batch[rows])],
            pa.string(),
        )

    return arrow_udf(decode, "string")(token_ids)


def _select_most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Select at most ``limit`` words, each more frequent than any excluded word.

    The cutoff comes from a histogram, which avoids sorting the words in a single task.
    """
    frequency_bin = floor(16 * log2("uses"))
    histogram = sorted(counts_df.groupBy(frequency_bin).count().collect(), reverse=True)
    running_totals = accumulate(num_words for _, num_words in histogram)
    return counts_df.filter(
        frequency_bin
        > next(
            (
                bin_id
                for (bin_id, _), total in zip(histogram, running_totals)
                if total > limit
            ),
            -1,
        )
    )


def _fits_lattice(words: pa.Array) -> pa.Array:
    return pc.less_equal(pc.binary_length(words), MAX_LATTICE_BYTES)


def _count_words(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for batch in batches:
        for rows in chunks(batch["text"], CHUNK_BYTES):
            words, _ = vocabulary.split(to_python_strings(batch["text"][rows]))
            counts = pa.record_batch(
                {
                    "word": words.dictionary,
                    "uses": np.bincount(words.indices.to_numpy()),
                }
            )
            yield counts.filter(_fits_lattice(words.dictionary))


def _extract_rare_words(
    vocabulary: Vocabulary, common: Broadcast, batches: Batches
) -> Batches:
    for batch in batches:
        for rows in chunks(batch["text"], CHUNK_BYTES):
            words, words_per_text = vocabulary.split(
                to_python_strings(batch["text"][rows])
            )
            is_rare = _find_word_indices(words.dictionary, common.value["word"]) < 0
            is_rare &= _fits_lattice(words.dictionary).to_numpy(zero_copy_only=False)
            word_indices = words.indices.to_numpy()
            text_word_pairs = (
                np.repeat(np.arange(len(words_per_text)) << 32, words_per_text)
                | word_indices
            )
            text_word_pairs = np.unique(text_word_pairs[is_rare[word_indices]])
            join_keys = batch["route"][rows].take(text_word_pairs >> 32)
            yield pa.record_batch(
                {
                    "route": join_keys,
                    "word": words.dictionary.take(text_word_pairs & 0xFFFFFFFF),
                }
            )


def _compress(texts: list[str]) -> list[bytes]:
    """Compress texts with zstd for their one shuffle, making them a third smaller than shuffle compression would."""
    compressor = zstandard.ZstdCompressor(level=1)
    return [compressor.compress(text.encode()) for text in texts]


def _assemble_encoded_docs(
    vocabulary: Vocabulary, common: Broadcast, batches: Batches
) -> Batches:
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for rows in chunks_by_size(batch["size"], CHUNK_BYTES):
            texts = [
                decompressor.decompress(compressed).decode()
                for compressed in batch["text"][rows].to_pylist()
            ]
            words, words_per_text = vocabulary.split(texts)
            distinct_word_tokens = _lookup_token_ids(
                words.dictionary,
                common.value,
                _split_ids_by_word(batch["rare"][rows]),
                vocabulary,
            )
            word_tokens = distinct_word_tokens.take(words.indices)
            token_ids = pa.ListArray.from_arrays(
                word_tokens.offsets.take(np.cumsum([0, *words_per_text])),
                word_tokens.values,
            )
            round_trip = [
                decoded == text
                for decoded, text in zip(vocabulary.decode(token_ids), texts)
            ]
            columns = [
                batch["doc_id"][rows],
                token_ids.value_lengths().cast(pa.int64()),
                token_ids,
                pa.array(round_trip),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "n_tokens", "token_ids", "round_trip"]
            )


def _split_ids_by_word(delimited_ids: pa.ListArray) -> pa.ListArray:
    ids = delimited_ids.flatten().to_numpy()
    return build_list_array(
        ids[ids != WORD_END], np.diff(np.flatnonzero(ids == WORD_END), prepend=-1) - 1
    )


def _lookup_token_ids(
    words: pa.Array, common: pa.Table, rare_ids: pa.ListArray, vocabulary: Vocabulary
) -> pa.ListArray:
    """Return the token ids of each word. Every word that fits the lattice must be in ``common`` or ``rare_ids``."""
    long_words = words.filter(pc.invert(_fits_lattice(words)))
    long_ids = pa.array(
        vocabulary.encode_words(long_words.to_pylist()) if len(long_words) else []
    )
    known_words = pa.concat_arrays(
        [
            *common["word"].chunks,
            vocabulary.spell(rare_ids).cast(pa.string()),
            long_words,
        ]
    )
    ids = pa.concat_arrays(
        [
            chunk.cast(pa.list_(pa.int32()))
            for chunk in (*common["ids"].chunks, rare_ids, long_ids)
        ]
    )
    indices = _find_word_indices(words, known_words)
    if (indices < 0).any():
        raise RuntimeError("The documents changed while they were being encoded.")
    return ids.take(indices)


def _find_word_indices(words: pa.Array, known_words: pa.Array) -> np.ndarray:
    """Return the index in ``known_words`` of each of the distinct ``words``, or -1 if it is missing.

    The hash table is built on ``words``, the smaller side.
    """
    indices = np.full(len(words) + 1, -1)
    indices[pc.index_in(known_words, words).fill_null(-1).to_numpy()] = np.arange(
        len(known_words)
    )
    return indices[:-1]
