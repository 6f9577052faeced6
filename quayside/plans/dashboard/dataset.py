"""Publish the dashboard dataset and its build metrics."""

import json
import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    struct,
    try_divide,
    year,
)

from quayside.errors import MissingInput
from quayside.functions.numbers import MILLION, round_to_cents
from quayside.functions.periods import (
    month_start,
    month_text,
    short_month_text,
    extract_year,
)
from quayside.functions.text import dotted_thousands
from quayside.operators.lookups import SPECIAL_AREAS
from quayside.operators.ranking import ascending
from quayside.plans.dashboard.facts import (
    ALL_DIMENSIONS,
    FIRST_PERIOD,
    WINDOW_MONTHS,
    load_facts,
)
from quayside.sources import files
from quayside.sources.scratch import materialize
from quayside.sources.sinks import (
    PublishedOutput,
    publish_csv,
    publish_json,
    publish_parquet,
)
from quayside.sources.tables import load_history

log = logging.getLogger(__name__)

DATASET = "dashboard_dataset"
FIGURES = "dashboard_figures.json"
TOTAL = "total"

# Only these columns are published; none of them identifies a declaration or an importer.
DIMENSION_COLUMNS = (
    "month_start",
    "sector",
    "chapter",
    "chapter_code",
    "origin",
    "map_name",
    "world_region",
    "origin_group",
    "mode_name",
    "mode_group",
)
MEASURE_COLUMNS = (
    "fob_usd",
    "item_count",
    "fob_recent_usd",
    "fob_previous_usd",
    "fob_2019_usd",
    "electricity_usd",
)
_TYPES = dict.fromkeys(MEASURE_COLUMNS, "double") | {
    "month_start": "date",
    "item_count": "bigint",
}
DATASET_SCHEMA = ", ".join(
    f"{name} {_TYPES.get(name, 'string')}"
    for name in DIMENSION_COLUMNS + MEASURE_COLUMNS
)


def build_dashboard(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Publish the dataset and its build metrics in one pass over the items, and return the metrics."""
    facts = materialize(load_facts(spark, data_dir, *ALL_DIMENSIONS), "dashboard-facts")
    publish_dataset(facts, out_dir)
    return publish_figures(
        facts, count_rows_by_month(load_history(spark, data_dir)), out_dir
    ).rows


def publish_dataset(facts: DataFrame, out_dir: str) -> PublishedOutput:
    """Write the dataset as a typed Parquet table that every sheet can query, and as sorted CSV."""
    parquet_output = publish_parquet(
        aggregate_dataset(facts), out_dir, f"{DATASET}.parquet"
    )
    publish_csv(
        parquet_output.rows.orderBy(*ascending(*DIMENSION_COLUMNS)),
        out_dir,
        f"{DATASET}.csv",
    )
    return parquet_output


def read_dataset(spark: SparkSession, stored_dir: str) -> DataFrame:
    """Read the dataset that a previous build published to ``stored_dir``."""
    return spark.read.schema(DATASET_SCHEMA).parquet(
        _require_published_path(spark, stored_dir, f"{DATASET}.parquet")
    )


def read_figures(spark: SparkSession, stored_dir: str) -> dict:
    return json.loads(
        files.read_text(spark, _require_published_path(spark, stored_dir, FIGURES))
    )


def aggregate_dataset(facts: DataFrame) -> DataFrame:
    """Aggregate facts by the dimension columns, combining codes that share labels and rounding amounts to cents."""
    return (
        facts.fillna({"chapter_code": ""})
        .groupBy(*DIMENSION_COLUMNS)
        .agg(
            *(
                (
                    F.sum(name) if name == "item_count" else round_to_cents(F.sum(name))
                ).alias(name)
                for name in MEASURE_COLUMNS
            )
        )
    )


def count_rows_by_month(history: DataFrame) -> DataFrame:
    return history.groupBy("periodo").agg(count("*").alias("source_rows"))


def publish_figures(
    facts: DataFrame, row_counts: DataFrame, out_dir: str
) -> PublishedOutput:
    """Write the build metrics as one JSON document. ``facts`` is read twice and should be materialized first."""
    monthly_counts = materialize(row_counts, "month-rows")
    metrics = materialize(compute_run_metrics(facts, monthly_counts), "figures")
    summary = _summarise_dataset(facts)
    document = {
        "generated": date.today().isoformat(),
        **summary,
        **_get_window_bounds(
            monthly_counts,
            lambda first, last: struct(
                month_text(first).alias("from"), month_text(last).alias("to")
            ),
        ),
        "captions": _get_window_bounds(monthly_counts, span_text)
        | _build_methodology_captions(metrics, summary["dataset_rows"]),
        "month_rows": dict(sorted(monthly_counts.collect())),
        "figures": sorted(
            (row.asDict() for row in metrics.collect()), key=lambda row: row["scope"]
        ),
    }
    path = publish_json(facts.sparkSession, document, out_dir, FIGURES)
    log.info(
        "The dataset has %d rows; its figures are in %s.",
        document["dataset_rows"],
        path,
    )
    return PublishedOutput(path, metrics)


def compute_run_metrics(facts: DataFrame, monthly_counts: DataFrame) -> DataFrame:
    """Compute source row, item, FOB, electricity and map coverage metrics, per year and in total."""

    def sum_counts(*columns: str) -> Column:
        return sum((coalesce(F.sum(column), lit(0)) for column in columns), lit(0))

    def sum_in_millions(column: str) -> Column:
        return F.round(round_to_cents(coalesce(F.sum(column), lit(0.0))) / MILLION, 1)

    counts_in_range = monthly_counts.filter(col("periodo") >= FIRST_PERIOD)
    rows_by_year = counts_in_range.select(
        extract_year("periodo").cast("string").alias("scope"), "source_rows"
    )
    # Unlike a grouped aggregation, a global one returns a row even when the history is empty.
    total_rows = counts_in_range.agg(
        lit(TOTAL).alias("scope"), F.sum("source_rows").alias("source_rows")
    )
    is_unmapped = col("map_name").isNull() & (col("world_region") != SPECIAL_AREAS)
    return (
        facts.withColumn(
            "scope", explode(array(year("month_start").cast("string"), lit(TOTAL)))
        )
        .unionByName(rows_by_year.union(total_rows), allowMissingColumns=True)
        .groupBy("scope")
        .agg(
            sum_counts("source_rows").alias("source_rows"),
            sum_counts("item_count", "electricity_items").alias("item_count"),
            sum_counts("electricity_items").alias("electricity_items"),
            sum_in_millions("electricity_usd").alias("electricity_musd"),
            sum_in_millions("fob_usd").alias("fob_musd"),
            count_distinct("map_name").alias("mapped_countries"),
            try_divide(
                F.sum(col("fob_usd") * is_unmapped.cast("int")), F.sum("fob_usd")
            ).alias("unmapped_share"),
        )
    )


def span_text(first: Column, last: Column) -> Column:
    """A caption such as ``sep 2025 a ago 2026``."""
    return concat(short_month_text(first), lit(" a "), short_month_text(last))


def _require_published_path(spark: SparkSession, stored_dir: str, name: str) -> str:
    if path := files.find_last_published(spark, stored_dir, name):
        return path
    raise MissingInput(
        f"There is no {name} in {stored_dir}. Build the dashboard there first."
    )


def _build_methodology_captions(metrics: DataFrame, dataset_rows: int) -> dict:
    total = metrics.filter(col("scope") == TOTAL).withColumn(
        "dataset_rows", lit(dataset_rows)
    )
    metric_names = (
        "source_rows",
        "item_count",
        "dataset_rows",
        "fob_musd",
        "electricity_items",
        "electricity_musd",
    )
    return (
        total.select(*(dotted_thousands(name).alias(name) for name in metric_names))
        .first()
        .asDict()
    )


def _summarise_dataset(facts: DataFrame) -> dict:
    summary = aggregate_dataset(facts).agg(
        month_text(F.min("month_start")).alias("first_month"),
        month_text(F.max("month_start")).alias("last_month"),
        count("*").alias("dataset_rows"),
        count_distinct("chapter").alias("chapter_count"),
    )
    return summary.first().asDict()


def _get_window_bounds(
    monthly_counts: DataFrame, formatter: Callable[[Column, Column], Column]
) -> dict:
    latest_month = month_start(F.max("periodo"))

    def format_bounds(windows_back: int) -> Column:
        end = add_months(latest_month, -windows_back * WINDOW_MONTHS)
        return formatter(add_months(end, 1 - WINDOW_MONTHS), end)

    return (
        monthly_counts.agg(
            format_bounds(0).alias("recent_window"),
            format_bounds(1).alias("previous_window"),
        )
        .first()
        .asDict(True)
    )
