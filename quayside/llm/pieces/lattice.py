"""Segment words with Spark built-in functions: join substrings to the piece table, then run Viterbi as a fold.

Summing the scores of a byte-pair encoding (BPE) model would produce segmentations the model was never trained on. BPE
always applies the highest-priority remaining merge, so it yields the segmentation whose merges, sorted by priority,
are lexicographically first. Adding the same merges to two paths preserves that ordering, which is all Viterbi
requires. A path is therefore scored by its sorted merges, and the best path matches the native encoder's output.

Edges and paths are arrays of integer steps. A negative step encodes a merge, with lower values applied first. A
non-negative step encodes a position and a piece id, so a sorted path holds its score followed by its ids in order.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    element_at,
    explode,
    flatten,
    from_json,
    least,
    lit,
    octet_length,
    rpad,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from quayside.llm.pieces.vocabulary import MAX_PIECES, MAX_POSITIONS, Vocabulary

# Adding this to a step advances its position by one character.
STRIDE = (MAX_POSITIONS + 1) * MAX_PIECES
SUFFIX_TYPE = pa.struct(
    {
        "tail": pa.string(),
        "size": pa.int32(),
        "id": pa.int32(),
        "edges": pa.list_(pa.list_(pa.int64())),
    }
)


def segment_words(words_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each ``word`` with its piece ``ids``. Words must be distinct, with 1 to ``MAX_POSITIONS - 1`` characters.

    If the input is already partitioned by ``word``, the edges are never shuffled.
    """
    position = struct("shift", "character", "edges")
    lattices_df = (
        _build_edges(words_df, vocabulary)
        .groupBy("word")
        .agg(collect_list(position).alias("places"))
    )
    id_steps = F.filter(_viterbi(sort_array("places")), lambda step: step >= 0)
    return lattices_df.select(
        "word",
        transform(id_steps, lambda step: (step % MAX_PIECES).cast("int")).alias("ids"),
    )


def _build_edges(words_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per position in a word, with its ``character`` steps and the longer ``edges`` that end there.

    Edge steps are relative and must still be offset by the position's ``shift``.
    """
    suffix_table = _build_suffix_table(vocabulary)
    suffixes_df = words_df.sparkSession.createDataFrame(suffix_table)
    end = col("end")
    shift = col("end").cast("long") * STRIDE
    fallback_steps = _byte_fallback_steps(
        col("word").substr(end, lit(1)), shift, vocabulary.byte_ids
    )
    return (
        _find_longest_suffixes(
            words_df, suffixes_df, max(suffix_table["size"].to_pylist(), default=1)
        )
        .join(broadcast(suffixes_df), "tail", "left")
        .select(
            "word",
            shift.alias("shift"),
            when(col("id").isNull(), fallback_steps)
            .otherwise(array(shift + col("id")))
            .alias("character"),
            coalesce("edges", array()).alias("edges"),
        )
    )


def _build_suffix_table(vocabulary: Vocabulary) -> pa.Table:
    """Build a lookup table with one row per distinct piece suffix (``tail``).

    Each row has the suffix's ``size``, the ``id`` of its last character, and the ``edges`` it ends with.
    """
    ids, edges = {}, {}
    for piece, piece_id, merges in zip(*vocabulary.piece_table().to_pydict().values()):
        ids[piece] = piece_id
        edges[piece] = [
            *(-merge * MAX_PIECES - len(piece) * STRIDE for merge in merges),
            piece_id,
        ]
    rows = [
        (
            suffix,
            len(suffix),
            ids.get(suffix[-1]),
            [edges[suffix[i:]] for i in range(len(suffix) - 1) if suffix[i:] in edges],
        )
        for suffix in dict.fromkeys(
            piece[i:] for piece in ids for i in range(len(piece))
        )
    ]
    return pa.Table.from_struct_array(pa.array(rows, SUFFIX_TYPE))


def _find_longest_suffixes(
    words_df: DataFrame, suffixes_df: DataFrame, max_length: int
) -> DataFrame:
    """For each ``end`` position, find the longest substring ending there that is a piece suffix (``tail``).

    That substring contains every piece ending at the position. Any suffix of a piece suffix is also a piece suffix,
    so its length can be found by binary search.
    """

    def get_suffix(length: Column) -> Column:
        return when(
            length <= col("end"), col("word").substr(col("end") - length + 1, length)
        )

    sizes_df = broadcast(suffixes_df.select("tail", "size"))
    ends = explode(sequence(lit(1), F.length("word")))
    positions_df = words_df.select("word", ends.alias("end"), lit(1).alias("known"))
    for bit in reversed(range((max_length - 1).bit_length())):
        candidates_df = positions_df.withColumn(
            "tail", get_suffix(col("known") + (1 << bit))
        ).join(sizes_df, "tail", "left")
        positions_df = candidates_df.select(
            "word", "end", coalesce("size", "known").alias("known")
        )
    return positions_df.select("word", "end", get_suffix(col("known")).alias("tail"))


def _byte_fallback_steps(
    character: Column, shift: Column, byte_ids: list[int]
) -> Column:
    """Return the steps for an out-of-vocabulary character, using the ids of its one to four UTF-8 bytes."""
    ids = from_json(lit(str(byte_ids)), "array<long>")
    octets = (
        conv(rpad(F.hex(character), 8, "0").substr(2 * i + 1, 2), 16, 10).cast("int")
        for i in range(4)
    )
    steps = (shift + i * MAX_PIECES + ids[octet] for i, octet in enumerate(octets))
    return F.slice(array(*steps), 1, octet_length(character))


def _viterbi(positions: Column) -> Column:
    """Return the best path through a word's lattice. The accumulator holds the best path to each position.

    A single character adds no merge, so appending it to the previous position's path keeps that path sorted.
    """

    def extend_paths(paths: Column, position: Column) -> Column:
        def relax_edge(best_path: Column, edge: Column) -> Column:
            steps = transform(edge, lambda step: step + position["shift"])
            return least(
                best_path,
                sort_array(_concat_arrays(element_at(paths, -size(edge)), steps)),
            )

        initial_path = _concat_arrays(element_at(paths, -1), position["character"])
        return _concat_arrays(
            paths, array(aggregate(position["edges"], initial_path, relax_edge))
        )

    return element_at(
        aggregate(positions, array(array()).cast("array<array<long>>"), extend_paths),
        -1,
    )


def _concat_arrays(first: Column, second: Column) -> Column:
    """Concatenate two arrays. This is much faster than ``concat`` inside a lambda, which Spark runs without codegen."""
    return flatten(array(first, second))
