"""Segment importers by the distribution of their purchases across sectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    when,
    zip_with,
)

from quayside.functions.codes import chapter_code
from quayside.operators.fitting import fit_to_convergence
from quayside.operators.items import ITEM_KEY, aggregate_items
from quayside.operators.lookups import OTHER, expand_chapter_ranges, with_sector
from quayside.sources.scratch import materialize

# k-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def segment_importers(
    history: DataFrame, sectors: DataFrame, num_segments: int = 8, min_items: int = 5
) -> DataFrame:
    """Cluster importers by k-means on their share of FOB in each sector.

    ``distance`` is the Euclidean distance from an importer's shares to its segment's centroid.
    """
    sector_names = sorted(
        {OTHER, *(row.sector_name for row in expand_chapter_ranges(sectors).collect())}
    )
    profiles = materialize(
        _build_sector_profiles(history, sectors, sector_names).filter(
            col("item_count") >= min_items
        ),
        "profiles",
    )
    assignments = _assign_segments(profiles, num_segments)
    centroid = array(*(avg(col("shares")[index]) for index in range(len(sector_names))))
    centroids = assignments.groupBy("segment_no").agg(centroid.alias("mean"))
    squared_diffs = zip_with(
        "shares", "mean", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one centroid per segment.
    with_centroids = assignments.join(broadcast(centroids), "segment_no")
    return with_centroids.select(
        "importer", "item_count", "fob_usd", "segment_no", distance.alias("distance")
    )


def _build_sector_profiles(
    history: DataFrame, sectors: DataFrame, sector_names: list[str]
) -> DataFrame:
    fob = col("fob_usd")
    shares = (
        F.sum(when(col("sector") == name, fob).otherwise(0.0)) / F.sum(fob)
        for name in sector_names
    )
    fields = {"importer": col("nombre_importador"), "chapter_code": chapter_code()}
    return (
        aggregate_items(history.withColumns(fields), ITEM_KEY, *fields)
        .filter((fob > 0) & col("importer").isNotNull())
        .transform(with_sector, sectors)
        .groupBy("importer")
        .agg(
            count("*").alias("item_count"),
            array(*shares).alias("shares"),
            F.sum(fob).alias("fob_usd"),
        )
    )


def _assign_segments(profiles: DataFrame, num_segments: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("segment_no", lit(1))
    features = profiles.withColumn("features", array_to_vector(col("shares")))
    models = [
        fit_to_convergence(KMeans(k=num_segments, seed=seed), features)
        for seed in SEEDS
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).withColumn(
        "segment_no", col("prediction") + 1
    )
