"""Exact Jaccard set similarity join using prefix filtering.

Identical sets are deduplicated first. The rest are compared only if they share a signature built from their rarest
elements. This misses no similar pair: given a global element order, two sets that overlap in ``n`` elements
have their first ``k`` common elements before their last ``n - k`` (Chaudhuri et al., 2006; Wang et al., 2012).
Frequent elements alone therefore never produce candidate pairs. Most sets are small and use two-element
signatures, which are far more selective when there are many sets and few distinct elements.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sha1,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from quayside.operators.joins import join_aggregate, salted_join
from quayside.sources.scratch import materialize

# Larger sets would generate too many two-element signatures, so they use single-element signatures.
MAX_PAIR_SIGNATURE_SET_SIZE = 48


def find_similar_sets(
    memberships_df: DataFrame,
    owner_col: str,
    element_col: str,
    threshold: float,
    min_size: int = 1,
    max_pair_set_size: int = MAX_PAIR_SIGNATURE_SET_SIZE,
) -> DataFrame:
    """Find all owner pairs whose sets have at least ``min_size`` elements and meet the similarity ``threshold``.

    Returns ``owner_a`` < ``owner_b``, ``shared_count`` and ``similarity``. Each set is collected into one array, so
    elements must come from a bounded vocabulary such as tariff codes.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1.")
    owner_sets_df = materialize(
        _collect_owner_sets(
            memberships_df.select(owner_col, element_col).toDF("owner", "element"),
            min_size,
        ),
        "sets",
    )
    sets_df = materialize(owner_sets_df.drop("owner").distinct(), "distinct-sets")
    self_matches_df = sets_df.select(
        col("set_id").alias("set_a"),
        col("set_id").alias("set_b"),
        col("size").alias("shared_count"),
        lit(1.0).alias("similarity"),
    )
    matches_df = _verified(
        _candidates(sets_df, threshold, max_pair_set_size), sets_df, threshold
    ).unionByName(self_matches_df)
    owner_matches_df = materialize(
        matches_df.join(
            owner_sets_df.select("set_id", "owner").toDF("set_a", "a"), "set_a"
        ),
        "set-matches",
    )
    return (
        salted_join(
            owner_matches_df,
            owner_sets_df.select("set_id", "owner").toDF("set_b", "b"),
            "set_b",
            spread_by="a",
        )
        .filter((col("set_a") != col("set_b")) | (col("a") < col("b")))
        .select(
            least("a", "b").alias("owner_a"),
            greatest("a", "b").alias("owner_b"),
            col("shared_count").cast("bigint"),
            "similarity",
        )
    )


def _collect_owner_sets(memberships_df: DataFrame, min_size: int) -> DataFrame:
    """Collect each owner's elements in ascending frequency order, with a content hash as ``set_id``."""
    distinct_df = materialize(memberships_df.dropna().distinct(), "memberships")
    elements_by_frequency = sort_array(collect_list(struct("count", "element")))[
        "element"
    ]
    return (
        join_aggregate(distinct_df, distinct_df.groupBy("element").count(), ["element"])
        .groupBy("owner")
        .agg(elements_by_frequency.alias("elements"))
        .withColumns(
            {"size": F.size("elements"), "set_id": unhex(sha1(to_json("elements")))}
        )
        .filter(col("size") >= min_size)
    )


def _candidates(
    sets_df: DataFrame, threshold: float, max_pair_set_size: int
) -> DataFrame:
    """Return candidate pairs that share a signature and pass the size filter, with the smaller set first."""

    def min_overlap_with_larger(size: Column) -> Column:
        return _ceil_with_tolerance(size * (2 * threshold / (1 + threshold)))

    def uses_pair_signatures(size: Column) -> Column:
        return (size <= max_pair_set_size) & (min_overlap_with_larger(size) >= 2)

    size = col("size")
    # The smallest possible match is a subset, so its size is also the minimum overlap.
    min_match_size = _ceil_with_tolerance(size * threshold)
    # The smaller set determines the signature type, so the larger set emits every type a match could use.
    smaller_df = _explode_signatures(
        sets_df,
        min_overlap_with_larger(size),
        pairs=uses_pair_signatures(size),
        singles=~uses_pair_signatures(size),
    )
    larger_df = _explode_signatures(
        sets_df,
        min_match_size,
        pairs=min_match_size <= max_pair_set_size,
        singles=~(uses_pair_signatures(min_match_size) & uses_pair_signatures(size)),
    )
    signature_matches_df = salted_join(
        larger_df.toDF("set_b", "size_b", "signature"),
        smaller_df.toDF("set_a", "size_a", "signature"),
        "signature",
        "set_b",
    )
    size_a, size_b = col("size_a"), col("size_b")
    return (
        signature_matches_df.filter(
            size_a.between(_ceil_with_tolerance(size_b * threshold), size_b)
        )
        .filter((size_a < size_b) | (col("set_a") < col("set_b")))
        .select("set_a", "set_b")
        .distinct()
    )


def _explode_signatures(
    sets_df: DataFrame, min_overlap: Column, pairs: Column, singles: Column
) -> DataFrame:
    """Return one row per set and prefix signature, to find matches sharing at least ``min_overlap`` elements."""

    def select_prefixes(condition: Column, signature_size: int) -> DataFrame:
        prefix = F.slice("elements", 1, col("size") - min_overlap + signature_size)
        return sets_df.filter(condition).select(
            "set_id", "size", prefix.alias("prefix")
        )

    following_elements = F.slice("prefix", col("index") + 2, col("size"))
    pair_signatures_df = (
        select_prefixes(pairs, 2)
        .select("*", posexplode("prefix").alias("index", "first"))
        .withColumn("second", explode(following_elements))
        .select("set_id", "size", xxhash64("first", "second"))
    )
    single_signatures_df = (
        select_prefixes(singles, 1)
        .withColumn("first", explode("prefix"))
        .select("set_id", "size", xxhash64("first"))
    )
    return pair_signatures_df.union(single_signatures_df)


def _verified(
    candidates_df: DataFrame, sets_df: DataFrame, threshold: float
) -> DataFrame:
    elements_df = sets_df.select("set_id", "elements")
    shared_count = col("shared_count")
    return (
        candidates_df.join(elements_df.toDF("set_a", "a"), "set_a")
        .join(elements_df.toDF("set_b", "b"), "set_b")
        .withColumn("shared_count", F.size(array_intersect("a", "b")))
        .select(
            "set_a",
            "set_b",
            shared_count,
            (shared_count / (F.size("a") + F.size("b") - shared_count)).alias(
                "similarity"
            ),
        )
        .filter(col("similarity") >= threshold)
    )


def _ceil_with_tolerance(bound: Column) -> Column:
    """Round a lower bound up, with a tolerance for floating-point error."""
    return ceil(bound - 1e-9).cast("int")
