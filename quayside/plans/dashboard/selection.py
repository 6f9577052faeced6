"""Cross-filtering for dashboard selections.

A selection filters the facts before a sheet is computed. Sheets precomputed for every possible selection instead
include each fact twice: under its own dimension member and under the rollup member that represents no selection.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    try_divide,
    when,
)

from quayside.functions.numbers import round_to_cents, variation
from quayside.functions.periods import date_to_period
from quayside.operators.ranking import descending_by
from quayside.plans.dashboard.measures import (
    sum_in_billions,
    moving_average,
    aggregate_recent_fob,
    filter_non_electricity,
)

NO_SELECTION = {"origin": "Todos los orígenes", "sector": "Todos los rubros"}


def select_members(
    facts: DataFrame, dimension: str, members: Collection[str]
) -> DataFrame:
    """Filter the facts to the selected origins or sectors. An empty selection keeps all rows."""
    return facts.filter(col(dimension).isin(list(members))) if members else facts


def build_selection_cards(
    facts: DataFrame, dimension: str, members: Collection[str]
) -> DataFrame:
    """Return one row with the selection's label, recent FOB and relative change.

    ``selection`` is the member's name if exactly one member matches, and the rollup label otherwise.
    """
    single_member = when(F.min(dimension) == F.max(dimension), F.min(dimension))
    return select_members(facts, dimension, members).agg(
        single_member.otherwise(NO_SELECTION[dimension]).alias("selection"),
        sum_in_billions("fob_recent_usd").alias("recent_bn"),
        variation(F.sum("fob_recent_usd"), F.sum("fob_previous_usd")).alias(
            "variation"
        ),
    )


def build_filtered_sheets(
    facts: DataFrame, dimension: str, members: Collection[str], top_sectors: int = 7
) -> DataFrame:
    """Recompute the ``month``, ``transport`` and ``sector`` sheets for a selection. ``facts`` should be materialized.

    The top sectors are ranked before filtering. The share denominator is total recent FOB, or a single origin's
    recent FOB if all of the member's selected rows come from that origin.
    """
    selected_df = select_members(filter_non_electricity(facts), dimension, members)
    monthly_df = (
        selected_df.groupBy("month_start")
        .agg(sum_in_billions("fob_usd").alias("fob_bn"))
        .select(
            lit("month").alias("sheet_name"),
            date_to_period("month_start").alias("member_name"),
            "fob_bn",
            moving_average().alias("moving_avg_bn"),
        )
    )
    sectors_df = facts.groupBy("sector").agg(
        round_to_cents(F.sum("fob_recent_usd")).alias("recent_usd")
    )
    top_sectors_df = (
        sectors_df.orderBy(*descending_by("recent_usd", "sector"))
        .limit(top_sectors)
        .agg(collect_list("sector"))
    )
    single_origin = when(F.min("origin") == F.max("origin"), F.min("origin"))
    denominator = coalesce(
        "recent_bn", facts.agg(sum_in_billions("fob_recent_usd")).scalar()
    )
    rankings_df = (
        selected_df.withColumnRenamed("mode_group", "transport")
        .unpivot(
            ["origin", "fob_recent_usd"],
            ["transport", "sector"],
            "sheet_name",
            "member_name",
        )
        .filter(
            (col("sheet_name") != "sector")
            | array_contains(top_sectors_df.scalar(), col("member_name"))
        )
        .groupBy("sheet_name", "member_name")
        .agg(
            sum_in_billions("fob_recent_usd").alias("fob_bn"),
            single_origin.alias("origin"),
        )
        .dropna(subset="fob_bn")
        .join(aggregate_recent_fob(facts, "origin"), "origin", "left")
        .select(
            "sheet_name",
            "member_name",
            "fob_bn",
            try_divide("fob_bn", denominator).alias("fob_share"),
        )
    )
    return monthly_df.unionByName(rankings_df, allowMissingColumns=True)


def with_rollup_member(facts: DataFrame, dimension: str) -> DataFrame:
    return facts.withColumn(
        dimension, explode(array(dimension, lit(NO_SELECTION[dimension])))
    )
