"""Streaming aggregations: monthly FOB totals from tax rows, and daily delivery counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    lit,
    trim,
    unix_seconds,
    window,
)

from quayside.functions.periods import month_index, date_to_period
from quayside.operators.items import MONTH_ITEM_KEY, aggregate_items
from quayside.operators.months import collect_periods
from quayside.sources.reports import file_period, is_record, line_field
from quayside.sources.scratch import materialize
from quayside.sources.versioned import VersionedTable
from quayside.streaming.runner import run_available_now

ITEMS_SCHEMA = (
    "periodo string, destinacion string, num_item int, fob_usd double, row_count bigint"
)
MONTH_TOTALS_SCHEMA = (
    "periodo string, row_count bigint, item_count bigint, fob_usd double"
)
DAY_SECONDS = 86_400


def update_monthly_totals(stream: DataFrame, out_dir: str) -> DataFrame:
    """Update and return monthly row counts, item counts and FOB totals from a stream of history rows.

    A later row can increase the value of any earlier item, so items can never be evicted. That state is too large
    for the state store, so items are stored in a table partitioned by month instead. Each batch reads, merges and
    re-aggregates only the months it affects.
    """
    spark = stream.sparkSession
    items = VersionedTable(
        spark, f"{out_dir}/items", ITEMS_SCHEMA, partition_by="periodo"
    )
    totals = VersionedTable(spark, f"{out_dir}/monthly_totals", MONTH_TOTALS_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_items = materialize(_aggregate_items(batch), "batch-items")
        batch_periods = collect_periods(batch_items)
        grouped = (
            items.read(batch_periods).unionByName(batch_items).groupBy(*MONTH_ITEM_KEY)
        )
        merged = grouped.agg(
            F.sum("row_count").alias("row_count"), F.max("fob_usd").alias("fob_usd")
        )
        items.merge_batch(merged.hint("rebalance", "periodo"), batch_id)
        totals.overwrite(
            _read_excluding_periods(totals, batch_periods).unionByName(
                _aggregate_monthly_totals(items.read(batch_periods))
            )
        )

    # Select columns on the stream, because Spark cannot push column pruning down from inside foreachBatch.
    run_available_now(
        stream.select(*MONTH_ITEM_KEY, "fob_unitario_usd"),
        process_batch,
        out_dir,
        items,
    )
    return totals.read()


def update_monthly_totals_from_versions(
    history: VersionedTable, out_dir: str
) -> DataFrame:
    """Update and return monthly totals from a versioned history table, whose months may also be replaced.

    Streams the table's versions. Each batch re-aggregates the months changed since the last processed version.
    """
    totals = VersionedTable(
        history.spark,
        f"{out_dir}/monthly_totals",
        f"{MONTH_TOTALS_SCHEMA}, version int",
    )

    def process_batch(*_: object) -> None:
        current = history.version()
        last_processed = totals.read().agg(F.max("version")).first()[0]
        changed = current.changed_since(
            history.version(last_processed) if last_processed else None
        )
        recomputed = _aggregate_monthly_totals(
            _aggregate_items(history.read(changed))
        ).withColumn("version", lit(current.number))
        totals.overwrite(
            recomputed
            if changed is None
            else _read_excluding_periods(totals, changed).unionByName(recomputed)
        )

    run_available_now(history.watch_versions(), process_batch, out_dir)
    return totals.read().drop("version")


def update_delivery_windows(lines: DataFrame, out_dir: str) -> DataFrame:
    """Count streamed report records per UTC arrival day and reporting month, and return the windows.

    The state is only one row per day and month, so no watermark is needed and late records are never dropped.
    """
    record_period = trim(line_field("fecha"))
    # Derive the date from epoch seconds so that it is independent of the session time zone.
    day = date_from_unix_date((unix_seconds("window.start") / DAY_SECONDS).cast("int"))
    windows = (
        lines.filter(is_record())
        .groupBy(window("received_at", "1 day"), file_period().alias("periodo"))
        .agg(
            count("*").alias("record_count"),
            count_if(record_period < file_period()).alias("backdated_count"),
        )
        .select(
            col("window.start").alias("window_start"),
            "periodo",
            "record_count",
            "backdated_count",
            (month_index(date_to_period(day)) - month_index("periodo")).alias(
                "months_behind"
            ),
        )
    )
    table = VersionedTable(
        lines.sparkSession, f"{out_dir}/delivery_windows", windows.schema
    )
    run_available_now(
        windows,
        lambda batch, _: table.overwrite(batch),
        out_dir,
        output_mode="complete",
    )
    return table.read()


def _aggregate_items(df: DataFrame) -> DataFrame:
    return aggregate_items(df, MONTH_ITEM_KEY, row_count=count("*"))


def _aggregate_monthly_totals(items: DataFrame) -> DataFrame:
    return items.groupBy("periodo").agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("item_count"),
        F.sum("fob_usd").alias("fob_usd"),
    )


def _read_excluding_periods(totals: VersionedTable, periods: list[str]) -> DataFrame:
    return totals.read().filter(~col("periodo").isin(periods))
