"""Discover the published months and determine which of them to load."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    substring,
    when,
)

from quayside.functions.links import resolve_link
from quayside.functions.periods import validate_period, extract_month
from quayside.sources.archives import find_reports

log = logging.getLogger(__name__)

# Matches a link to a monthly archive on the download page.
ARCHIVE_LINK = r"""(?i)href=["']([^"']*download\.aspx\?filename=[0-9]{6}\.zip)["']"""


@dataclass(frozen=True)
class PeriodFilter:
    """Optional filters on the months that a job processes. A month must match every filter that is set."""

    first: str | None = None
    last: str | None = None
    only: Collection[str] = ()

    def __post_init__(self) -> None:
        for period in (self.first, self.last, *self.only):
            if period is not None:
                validate_period(period)

    def among(self, published: Collection[str]) -> list[str]:
        """Return the matching months in order, warning about any in ``only`` that are not published."""
        if unpublished := sorted(set(self.only) - set(published)):
            log.warning("These months are not published: %s", ", ".join(unpublished))
        return sorted(filter(self._allows, published))

    def _allows(self, period: str) -> bool:
        return (self.first or period) <= period <= (self.last or period) and period in (
            self.only or [period]
        )


ALL_PERIODS = PeriodFilter()


def extract_links(pages_df: DataFrame, base_url: str) -> DataFrame:
    """Return each month's URL on each saved page, keeping the last link because corrections are listed later."""
    return (
        _extract_archive_links(pages_df)
        .groupBy("page_id", "periodo")
        .agg(max_by("link", "place").alias("link"), count("*").alias("link_count"))
        .select(
            "page_id",
            "periodo",
            resolve_link(col("link"), base_url).alias("url"),
            "link_count",
            extract_month("periodo").between(1, 12).alias("valid_month"),
        )
    )


def get_published_periods(pages_df: DataFrame) -> DataFrame:
    """Return each distinct ``periodo``, including invalid months, on the latest page that has archive links."""
    with_links_df = pages_df.filter(col("html").rlike(ARCHIVE_LINK))
    return (
        _extract_archive_links(
            with_links_df.orderBy(desc("fetched_at"), desc("page_id")).limit(1)
        )
        .select("periodo")
        .distinct()
    )


def plan_downloads(
    pages_df: DataFrame, members_df: DataFrame, loaded_periods: Collection[str]
) -> DataFrame:
    """Return the load status of each month on the latest page that has links, given ``loaded_periods``.

    An update appends the ``due`` months; a ``backfill`` month precedes the last loaded period and needs a reload.
    """
    has_report = col("member_path").isNotNull()
    load_status = (
        when(col("periodo").isin(list(loaded_periods)), "loaded")
        .when(col("has_aggregated").isNull(), "no_archive")
        .when(
            has_report & (col("periodo") <= max(loaded_periods, default="")), "backfill"
        )
        .when(has_report, "due")
        .when(col("has_aggregated"), "aggregated_only")
        .otherwise("no_report")
    )
    return (
        get_published_periods(pages_df)
        .join(find_reports(members_df, "periodo"), "periodo", "left")
        .select("periodo", "member_path", load_status.alias("verdict"))
    )


def _extract_archive_links(pages_df: DataFrame) -> DataFrame:
    links = posexplode(regexp_extract_all("html", lit(ARCHIVE_LINK), 1)).alias(
        "place", "link"
    )
    return pages_df.select("page_id", links).withColumn(
        "periodo", substring("link", -len("YYYYMM.zip"), 6)
    )
