"""An explorer session that reads the history once and serves all views from the materialized selection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.errors import JobError
from quayside.plans.analysis.summaries import run_sql
from quayside.plans.explorer import views
from quayside.plans.explorer.filters import Filters
from quayside.sources.scratch import materialize
from quayside.sources.sinks import publish_text

SQL_NAME = "explorer_selection.sql"
ITEM_VIEWS = {
    "overview": views.overview,
    "series": views.evolution,
    "month_by_year": views.month_by_year,
    "rankings": views.rankings,
    "summaries": views.summaries,
    "items": lambda items: items,
}
VIEW_NAMES = ("cards", *ITEM_VIEWS)


class ExplorerSession:
    """Holds the materialized ``items`` selected by the filters or by an edited version of their ``sql``.

    An edited query defines no prior period, so its KPI cards have no period-over-period change.
    """

    def __init__(
        self, history: DataFrame, filters: Filters, edited_sql: str | None = None
    ):
        self.sql = edited_sql or filters.sql()
        self._first = None if edited_sql else filters.first_period
        selected_items = (
            run_sql(history, edited_sql)
            if edited_sql
            else views.select_current_and_prior_items(history, filters)
        )
        self._both_spans = materialize(selected_items, "selection")
        self.items = (
            self._both_spans.filter(col("periodo") >= self._first)
            if self._first
            else self._both_spans
        )

    def view(self, name: str) -> DataFrame:
        if name not in VIEW_NAMES:
            raise JobError(
                f"There is no view {name}. Choose from: {', '.join(VIEW_NAMES)}"
            )
        return (
            views.compare_with_prior_period(self._both_spans, self._first)
            if name == "cards"
            else ITEM_VIEWS[name](self.items)
        )

    def publish_sql(self, out_dir: str) -> str:
        return publish_text(self.items.sparkSession, self.sql, out_dir, SQL_NAME)
