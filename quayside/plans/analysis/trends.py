"""Yearly trends in prices, origins and importer retention.

Items are aggregated by year before any window is applied, so a window partition holds at most one row per year, or
per year and origin code.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    lit,
    map_from_entries,
    product,
    sequence,
    sqrt,
    struct,
    trim,
    try_element_at,
    when,
)

from quayside.functions.codes import chapter_code, is_electricity, ncm6
from quayside.functions.names import repair_enye, normalize_name
from quayside.functions.numbers import round_to_cents
from quayside.functions.periods import extract_year
from quayside.operators.items import (
    ITEM_KEY,
    MONTH_ITEM_KEY,
    OFFICE_ITEM_KEY,
    aggregate_items,
)
from quayside.operators.lookups import with_sector
from quayside.plans.analysis.prices import PRODUCT_KEY

INDEX_BASE = 100


def compute_price_index(
    history: DataFrame, sectors: DataFrame, first_period: str
) -> DataFrame:
    """Decompose each sector's yearly change into a Fisher price index and a volume ratio, excluding electricity.

    Only products also traded in the previous calendar year are compared; ``coverage`` is their share of FOB.
    The index is chained and resets to 100 in a year with no matched products.
    """
    fob = col("fob_usd")
    quantity = col("cant_unidad_medida")
    year = col("year_no")
    filtered = history.filter(col("periodo") >= first_period)
    items = aggregate_items(
        filtered, OFFICE_ITEM_KEY, "periodo", *PRODUCT_KEY, "cant_unidad_medida"
    ).dropna(subset=PRODUCT_KEY)
    previous_year_window = (
        Window.partitionBy(*PRODUCT_KEY).orderBy(year).rangeBetween(-1, -1)
    )
    products = (
        items.filter((fob > 0) & (quantity > 0) & ~is_electricity())
        .groupBy(*PRODUCT_KEY, extract_year("periodo").alias("year_no"))
        .agg(F.sum(fob).alias("fob_usd"), F.sum(quantity).alias("cant_unidad_medida"))
        .withColumn("old_usd", F.max(fob).over(previous_year_window))
        .withColumn("growth", quantity / F.max(quantity).over(previous_year_window))
        .withColumn("chapter_code", chapter_code())
    )
    matched_fob = F.sum(when(col("growth").isNotNull(), fob))
    previous_fob = F.sum("old_usd")
    laspeyres = F.sum(fob / col("growth")) / previous_fob
    paasche = matched_fob / F.sum(col("old_usd") * col("growth"))
    price_ratio = sqrt(laspeyres * paasche)
    break_count = count_if(col("matched_count") == 0).over(
        Window.partitionBy("sector").orderBy(year)
    )
    chained_ratio = product("price_ratio").over(
        Window.partitionBy("sector", "breaks").orderBy(year)
    )
    return (
        with_sector(products, sectors)
        .groupBy("sector", "year_no")
        .agg(
            count("growth").alias("matched_count"),
            (coalesce(matched_fob, lit(0.0)) / F.sum(fob)).alias("coverage"),
            price_ratio.alias("price_ratio"),
            (matched_fob / previous_fob / price_ratio).alias("volume_ratio"),
        )
        .withColumn("breaks", break_count)
        .withColumn("price_index", INDEX_BASE * coalesce(chained_ratio, lit(1.0)))
        .drop("breaks")
    )


def find_origin_switches(history: DataFrame) -> DataFrame:
    """Find the years in which an importer's top origin for a product differs from the last year it imported it.

    ``first_time`` is true if the importer had never bought the product from the new origin before.
    """
    importer_product_key = ["importer", "ncm6"]
    fob = col("fob_usd")
    year = col("year_no")
    with_importer = history.withColumn("importer", col("nombre_importador"))
    items = aggregate_items(
        with_importer, ITEM_KEY, "periodo", "pos_ncm", "pais_origen", "importer"
    )
    origin_totals = (
        items.withColumns(
            {
                "ncm6": ncm6(),
                "year_no": extract_year("periodo"),
                "origin": trim("pais_origen"),
            }
        )
        .filter((fob > 0) & (col("origin") != ""))
        .dropna(subset=importer_product_key)
        .groupBy(*importer_product_key, "year_no", "origin")
        .agg(F.sum(fob).alias("fob_usd"))
        # All downstream steps are keyed by importer and product, so they share this one shuffle.
        .repartition(*importer_product_key)
        .withColumn(
            "first_time",
            year
            == F.min(year).over(Window.partitionBy(*importer_product_key, "origin")),
        )
    )
    top_origin = F.min(
        struct(-round_to_cents(fob), "origin", fob.alias("origin_usd"), "first_time")
    ).alias("main")
    yearly_totals = origin_totals.groupBy(*importer_product_key, "year_no").agg(
        top_origin, F.sum(fob).alias("fob_usd")
    )
    share = col("main.origin_usd") / fob

    def get_previous(column: Column | str) -> Column:
        return lag(column).over(Window.partitionBy(*importer_product_key).orderBy(year))

    return yearly_totals.select(
        *importer_product_key,
        "year_no",
        get_previous(year).alias("previous_year"),
        get_previous("main.origin").alias("old_origin"),
        col("main.origin").alias("new_origin"),
        "fob_usd",
        get_previous(share).alias("old_share"),
        share.alias("new_share"),
        "main.first_time",
    ).filter(col("old_origin") != col("new_origin"))


def compute_cohort_retention(history: DataFrame) -> DataFrame:
    """Count active, reactivated and churned importers per year, in cohorts defined by first year of activity."""
    year = col("year_no")
    cohort_year = col("cohort_year")
    importer_window = Window.partitionBy("importer").orderBy(year)
    last_year = history.agg(F.max(extract_year("periodo"))).scalar()
    cohort_activity = (
        aggregate_items(history, MONTH_ITEM_KEY, "nombre_importador")
        .groupBy(
            repair_enye(normalize_name()).alias("importer"),
            extract_year("periodo").alias("year_no"),
        )
        .agg(F.sum("fob_usd").alias("fob_usd"))
        .filter(col("importer") != "")
        .withColumns(
            {
                "cohort_year": F.min(year).over(importer_window),
                "is_back": lag(year).over(importer_window) < year - 1,
            }
        )
        .groupBy("cohort_year", "year_no")
        .agg(
            count("*").alias("active"),
            count_if("is_back").alias("back"),
            F.sum("fob_usd").alias("fob_usd"),
        )
    )
    entries = collect_list(struct(year, struct("active", "back", "fob_usd")))
    by_cohort = cohort_activity.groupBy("cohort_year").agg(
        map_from_entries(entries).alias("by_year")
    )

    def get_count(metric: str, target_year: Column) -> Column:
        return coalesce(try_element_at("by_year", target_year)[metric], lit(0))

    # Churned importers were active the previous year but not retained; retained = active - reactivated.
    churned_count = get_count("active", year - 1) - (
        get_count("active", year) - get_count("back", year)
    )
    year_spine = by_cohort.withColumn(
        "years", sequence(cohort_year, last_year)
    ).withColumn("year_no", explode("years"))
    return year_spine.select(
        "cohort_year",
        "year_no",
        get_count("active", cohort_year).alias("cohort_size"),
        get_count("active", year).alias("active_count"),
        get_count("back", year).alias("returned_count"),
        when(year > cohort_year, churned_count).otherwise(0).alias("lost_count"),
        (get_count("active", year) / get_count("active", cohort_year)).alias(
            "retention"
        ),
        try_element_at("by_year", year)["fob_usd"].alias("fob_usd"),
    )
