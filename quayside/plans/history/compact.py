"""Compact history without tax data: far fewer rows, with identical results for item-level reports."""

from pyspark.sql import DataFrame

from quayside.errors import MissingInput, OutputExistsError
from quayside.plans.history.order import in_history_order
from quayside.sources.history import get_history_table
from quayside.sources.schema import HISTORY_COLUMNS, HISTORY_SCHEMA

COMPACT = "impo_compact"
TAX_COLUMNS = ("arancel_concepto", "arancel_monto")


def write_compact_history(
    history: DataFrame, path: str, *, by_month: bool = True
) -> DataFrame:
    """Null out the tax columns, deduplicate, and write the result as a separate history table.

    Conflicting rows for the same item are preserved, so any grouping key or filter can still be applied. Reports that
    count rows or sum taxes need the full history.

    ``by_month`` sorts and partitions by month at the cost of a second shuffle. This enables partition pruning for
    reports that filter by month, but is not worthwhile for a copy that is always scanned in full.
    """
    table = get_history_table(history.sparkSession, path)
    if not table.read().dropna(how="all", subset=TAX_COLUMNS).isEmpty():
        raise OutputExistsError(
            f"{path} holds a full history, whose taxes would be lost. Choose another folder."
        )
    rows = _deduplicate_without_taxes(history)
    table.overwrite(in_history_order(rows) if by_month else rows, partitioned=by_month)
    return table.read()


def overwrite_compact_months(rows: DataFrame, path: str) -> None:
    """Overwrite or add the whole months in ``rows`` in a compact history, leaving other months' files untouched."""
    table = get_history_table(rows.sparkSession, path)
    if not table.exists():
        raise MissingInput(f"There is no compact history at {path} to renew.")
    table.replace_partitions(in_history_order(_deduplicate_without_taxes(rows)))


def _deduplicate_without_taxes(rows: DataFrame) -> DataFrame:
    return (
        rows.select(*HISTORY_COLUMNS).drop(*TAX_COLUMNS).distinct().to(HISTORY_SCHEMA)
    )
