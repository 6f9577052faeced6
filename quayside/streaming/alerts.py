"""Streaming alerts on report lines: watchlist matches, price outliers, and new importer-product pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, pmod, struct, xxhash64

from quayside.functions.codes import ncm6
from quayside.functions.names import normalize_name
from quayside.operators.items import ITEM_KEY
from quayside.operators.joins import null_safe_join, join_aggregate, find_existing_keys
from quayside.operators.quantiles import iqr_fences, is_price_outlier
from quayside.plans.analysis.prices import (
    PRODUCT_KEY,
    compute_unit_prices,
    compute_product_quartiles,
)
from quayside.plans.exports.watchlist import filter_by_watchlist
from quayside.sources.reports import parse_records
from quayside.sources.scratch import materialize
from quayside.sources.versioned import VersionedTable
from quayside.streaming.runner import get_or_create_static_table, run_available_now

WATCH_ALERTS_SCHEMA = (
    "destinacion string, num_item int, ncm6 string, periodo string, importer string, fob_usd double, "
    "received_at timestamp"
)
PRICE_ALERTS_SCHEMA = (
    "destinacion string, num_item int, pos_ncm string, unidad_medida string, unit_price double, "
    "low_fence double, high_fence double"
)
PAIR_KEY = ["importer", "ncm6"]
# Number of hash partitions for stored pairs, so that a small batch touches only a few of them.
PAIR_SHARDS = 32
PAIR_OBSERVATIONS_SCHEMA = (
    "importer string, ncm6 string, destinacion string, periodo string, received_at timestamp, new_importer boolean, "
    "shard string"
)
NEW_PAIRS_SCHEMA = (
    "importer string, ncm6 string, first_period string, first_received_at timestamp, "
    "declaration_count bigint, new_importer boolean, shard string"
)


def raise_watchlist_alerts(
    lines: DataFrame, codes: DataFrame, out_dir: str
) -> DataFrame:
    """Append one alert per item with a watchlisted code, using its earliest matching record, and return all alerts.

    A backlog may be processed out of arrival order, so each batch only stages its matches, and alerts are raised
    after the last batch. Deduplicating against stored alerts suppresses repeats, however late an item reappears.
    """
    spark = lines.sparkSession
    staging = VersionedTable(
        spark,
        f"{out_dir}/noted_matches",
        WATCH_ALERTS_SCHEMA + ", file_path string, line_no bigint",
    )
    alerts = VersionedTable(spark, f"{out_dir}/watchlist_alerts", WATCH_ALERTS_SCHEMA)

    def keep_earliest(matches: DataFrame) -> DataFrame:
        record = struct(
            "received_at",
            "file_path",
            "line_no",
            "ncm6",
            "periodo",
            "importer",
            "fob_usd",
        )
        return (
            matches.groupBy(*ITEM_KEY)
            .agg(F.min(record).alias("record"))
            .select(*ITEM_KEY, "record.*")
        )

    records = filter_by_watchlist(
        parse_records(lines, "received_at", "file_path", "line_no"), codes
    )
    renamed = records.withColumnsRenamed(
        {"nombre_importador": "importer", "fob_unitario_usd": "fob_usd"}
    )
    run_available_now(
        renamed.select(staging.schema.fieldNames()),
        lambda batch, _: staging.append(keep_earliest(batch)),
        out_dir,
    )
    if staging.version().folders:
        _append_new_alerts(alerts, keep_earliest(staging.read()), ITEM_KEY)
        staging.overwrite_with({})
    return alerts.read()


def raise_price_alerts(lines: DataFrame, history: DataFrame, out_dir: str) -> DataFrame:
    """Append an alert for each unit price outside its product's historical IQR fences, and return all alerts.

    New alerts are deduplicated against the alerts table, so the stream itself is stateless.
    """
    spark = lines.sparkSession
    fob = col("fob_unitario_usd")

    def compute_product_fences() -> DataFrame:
        low, high = iqr_fences(col("q1"), col("q3"))
        quartiles = compute_product_quartiles(
            materialize(compute_unit_prices(history, fob).distinct(), "unit-prices")
        )
        return quartiles.select(
            *PRODUCT_KEY, low.alias("low_fence"), high.alias("high_fence")
        )

    fences = get_or_create_static_table(
        spark, out_dir, "price_fences", compute_product_fences
    )
    alerts = VersionedTable(spark, f"{out_dir}/price_alerts", PRICE_ALERTS_SCHEMA)

    def process_batch(prices: DataFrame, _: int) -> None:
        # Join per batch rather than on the stream, so that adaptive query execution can handle skewed product keys.
        is_outlier = is_price_outlier(
            col("unit_price"), col("low_fence"), col("high_fence")
        )
        _append_new_alerts(
            alerts,
            fences.join(prices, PRODUCT_KEY).filter(is_outlier).distinct(),
            prices.columns,
        )

    run_available_now(
        compute_unit_prices(parse_records(lines), fob), process_batch, out_dir
    )
    return alerts.read()


def track_new_products(lines: DataFrame, history: DataFrame, out_dir: str) -> DataFrame:
    """Update and return the table of importer-product pairs that are absent from the history.

    Each batch logs the declarations that contain a new pair, and only those pairs are re-aggregated from the
    log, so a declaration that spans batches is counted once.
    """
    spark = lines.sparkSession
    pair_cols = [normalize_name().alias("importer"), ncm6().alias("ncm6")]
    known_pairs = get_or_create_static_table(
        spark, out_dir, "known_pairs", lambda: history.select(*pair_cols).distinct()
    )
    observations = VersionedTable(
        spark, f"{out_dir}/sightings", PAIR_OBSERVATIONS_SCHEMA, partition_by="shard"
    )
    new_pairs = VersionedTable(
        spark, f"{out_dir}/new_pairs", NEW_PAIRS_SCHEMA, partition_by="shard"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updates = materialize(
            _find_new_pairs(materialize(batch.distinct(), "batch-pairs"), known_pairs),
            "batch-sightings",
        )
        shards = [row.shard for row in updates.select("shard").distinct().collect()]
        observations.append(updates.hint("rebalance", "shard"), batch_id=batch_id)
        grouped = (
            observations.read(shards)
            .join(updates, PAIR_KEY, "left_semi")
            .groupBy(*PAIR_KEY, "new_importer", "shard")
        )
        recomputed = grouped.agg(
            F.min("periodo").alias("first_period"),
            F.min("received_at").alias("first_received_at"),
            count_distinct("destinacion").alias("declaration_count"),
        )
        unchanged = new_pairs.read(shards).join(updates, PAIR_KEY, "left_anti")
        new_pairs.replace_partitions(
            unchanged.unionByName(recomputed).hint("rebalance", "shard")
        )

    records = parse_records(lines, "received_at").select(
        *pair_cols, "destinacion", "periodo", "received_at"
    )
    run_available_now(
        records.filter((col("importer") != "") & (col("ncm6") != "")),
        process_batch,
        out_dir,
        observations,
    )
    return new_pairs.read().drop("shard")


def _find_new_pairs(batch: DataFrame, known_pairs: DataFrame) -> DataFrame:
    known_importers = find_existing_keys(known_pairs, batch, ["importer"]).withColumn(
        "new_importer", lit(False)
    )
    new_pairs = join_aggregate(
        batch, find_existing_keys(known_pairs, batch, PAIR_KEY), PAIR_KEY, "left_anti"
    )
    shard = pmod(xxhash64(*PAIR_KEY), lit(PAIR_SHARDS)).cast("string")
    return (
        join_aggregate(new_pairs, known_importers, ["importer"], "left")
        .fillna(True)
        .withColumn("shard", shard)
    )


def _append_new_alerts(
    alerts: VersionedTable, candidates: DataFrame, key_cols: Sequence[str]
) -> None:
    """Append only the rows whose key is not yet in the alerts table, so that replays are idempotent."""
    candidates = materialize(candidates, "batch-alerts")
    if not candidates.isEmpty():
        alerts.append(
            null_safe_join(
                candidates,
                find_existing_keys(alerts.read(), candidates, key_cols),
                key_cols,
                "left_anti",
            )
        )
