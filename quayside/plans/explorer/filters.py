"""Define the explorer filters, select matching items, and generate equivalent SQL that users can edit."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.functions.names import CORRUPTED_ENYE_PATTERN, repair_enye
from quayside.functions.periods import first_period_from, last_period_to
from quayside.functions.text import build_like_pattern, sql_literal
from quayside.operators.items import MONTH_ITEM_KEY, aggregate_items

SELECTION_SQL = """\
SELECT periodo, destinacion, num_item, max(fob_unitario_usd) AS fob_usd,
       max(importer) AS importer, max(adu) AS adu, max(pos_ncm) AS pos_ncm
FROM (SELECT *, regexp_replace(nombre_importador, {lost_enye}, 'Ñ') AS importer FROM impo)
WHERE {condition}
GROUP BY periodo, destinacion, num_item
"""


@dataclass(frozen=True)
class Filters:
    """Optional row filters, combined with AND. An unset filter keeps all rows, including those with nulls.

    Either period bound may be a date, in which case a month is included if its first day falls within the range.
    """

    importer: str | None = None
    tariff_prefix: str | None = None
    origin: str | None = None
    offices: Collection[str] = ()
    regime_types: Collection[str] = ()
    first_period: str | date | None = None
    last_period: str | date | None = None

    def __post_init__(self) -> None:
        for name, to_period in (
            ("first_period", first_period_from),
            ("last_period", last_period_to),
        ):
            if value := getattr(self, name):
                object.__setattr__(self, name, to_period(value))

    def condition(self) -> str:
        """Build a SQL predicate for history rows with an ``importer`` column, with the cheap conditions first."""
        predicates = {
            "periodo >= {}": self.first_period,
            "periodo <= {}": self.last_period,
            "pais_origen = {}": self.origin,
            "startswith(pos_ncm, {})": self.tariff_prefix,
            "adu IN ({})": self.offices,
            "substr(destinacion, 6, 4) IN ({})": self.regime_types,
            "upper(importer) LIKE upper({})": self.importer
            and build_like_pattern(self.importer),
        }
        params = {
            template: [value] if isinstance(value, str) else value
            for template, value in predicates.items()
            if value
        }
        return (
            "\n  AND ".join(
                template.format(", ".join(map(sql_literal, params[template])))
                for template in params
            )
            or "true"
        )

    def sql(self) -> str:
        """Build a query on the ``impo`` relation that returns the same rows as ``select_items``."""
        return SELECTION_SQL.format(
            lost_enye=sql_literal(CORRUPTED_ENYE_PATTERN), condition=self.condition()
        )


NO_FILTERS = Filters()


def select_items(history: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Repair any corrupted ``Ñ`` in ``importer``, then filter the history and aggregate it to item level."""
    filtered_df = history.withColumn(
        "importer", repair_enye(col("nombre_importador"))
    ).filter(filters.condition())
    return aggregate_items(filtered_df, MONTH_ITEM_KEY, "importer", "adu", "pos_ncm")
