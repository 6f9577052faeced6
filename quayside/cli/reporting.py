"""Commands that query the history table. Each returns the results to print, if any."""

import inspect
import logging
from argparse import Namespace

from pyspark.sql import SparkSession

from quayside.catalog import QUERIES
from quayside.cli.parameters import parse_query_parameters
from quayside.errors import JobError
from quayside.plans.analysis import summaries
from quayside.plans.analysis.rankings import rank_importers
from quayside.plans.dashboard.queries import dashboard_publish
from quayside.plans.explorer import views
from quayside.plans.explorer.filters import Filters
from quayside.plans.explorer.session import VIEW_NAMES, ExplorerSession
from quayside.plans.exports import extracts
from quayside.plans.exports.demo import publish_demo
from quayside.plans.exports.month_table import export_month_table
from quayside.plans.exports.watchlist import export_code_summary, export_item_detail
from quayside.plans.history.yearly import read_years
from quayside.sources import files
from quayside.sources.history import Source, choose_source
from quayside.sources.sinks import publish_parquet
from quayside.sources.tables import (
    history_path,
    load_history,
    load_table,
    register_tables,
)
from quayside.sources.watchlist import load_watchlist

log = logging.getLogger(__name__)


def summary(spark: SparkSession, args: Namespace) -> list:
    """Summarise the data directory's latest monthly file, falling back to the history table, and rank importers."""
    source = _build_source(spark, args)
    summary_df = (
        summaries.summarise_source(source)
        if source.period
        else summaries.summarise_history(source.rows)
    )
    return [summary_df, rank_importers(source.rows)]


def columns(spark: SparkSession, args: Namespace) -> list:
    """List the history table's columns and their types."""
    return [summaries.describe_columns(_build_source(spark, args).rows)]


def sql(spark: SparkSession, args: Namespace) -> list:
    """Run SQL with the history table registered as impo and the other tables under their own names."""
    register_tables(spark, args.data)
    return [summaries.run_sql(_build_source(spark, args).rows, args.sql)]


def query(spark: SparkSession, args: Namespace) -> list:
    """Run a built-in query by name, with default or custom parameters."""
    if args.name not in QUERIES:
        raise JobError(
            f"There is no query {args.name}. Choose from: {', '.join(sorted(QUERIES))}"
        )
    query_func = QUERIES[args.name]
    options = (
        {"out_dir": args.out}
        if "out_dir" in inspect.signature(query_func).parameters
        else {}
    )
    result_df = query_func(
        spark,
        args.data,
        **(options | parse_query_parameters(query_func, args.settings)),
    )
    return [
        (
            publish_parquet(result_df, args.out, f"{args.name}.parquet").rows
            if args.out
            else result_df
        )
    ]


def export_importer(spark: SparkSession, args: Namespace) -> list:
    """Export all rows for importers that match a search pattern, and list the matching names."""
    return [
        extracts.export_importer(
            _build_source(spark, args).rows, args.out, args.search, args.tariff
        ).names.rows
    ]


def export_tariff(spark: SparkSession, args: Namespace) -> list:
    """Export all rows that match a tariff prefix."""
    return [
        extracts.export_tariff(
            load_history(spark, args.data), args.out, args.prefix
        ).path
    ]


def month_table(spark: SparkSession, args: Namespace) -> None:
    """Export one labelled row per item from the latest monthly file, falling back to a month of the history table."""
    export_month_table(
        _build_source(spark, args),
        load_table(spark, args.data, "code_labels"),
        args.out,
        args.month,
    )


def watchlist(spark: SparkSession, args: Namespace) -> None:
    """Export items that match the watchlist's tariff codes, and a summary per code."""
    history_df = _build_source(spark, args).rows
    codes = load_watchlist(spark, args.data, args.file)
    export_item_detail(
        history_df, codes, load_table(spark, args.data, "code_labels"), args.out
    )
    export_code_summary(history_df, codes, args.out)


def demo(spark: SparkSession, args: Namespace) -> None:
    """Export a public dataset of recent glove imports, excluding private individuals."""
    publish_demo(spark, args.history, args.out)


def explore(spark: SparkSession, args: Namespace) -> list:
    """Show explorer views of the filtered items, export those items, and save the query as SQL."""
    history_df = (
        read_years(spark, args.data, args.year)
        if args.year
        else load_history(spark, args.data)
    )
    filters = Filters(
        args.importer,
        args.tariff,
        args.origin,
        args.office,
        args.regime,
        args.first,
        args.last,
    )
    session = ExplorerSession(
        history_df,
        filters,
        args.sql_file and files.read_text_without_checksum(spark, args.sql_file),
    )
    view_outputs = [
        output
        for name in args.view or VIEW_NAMES
        for output in (name, session.view(name))
    ]
    return [
        *view_outputs,
        views.export_items(session.items, args.out).path,
        session.publish_sql(args.out),
    ]


def dashboard(spark: SparkSession, args: Namespace) -> list:
    """Publish the dashboard's dataset, its summary statistics, and the sheets for every page."""
    return [dashboard_publish(spark, args.data, args.stored, args.out)]


def _build_source(spark: SparkSession, args: Namespace) -> Source:
    source = choose_source(spark, args.data, history_path(args.data))
    if source.period:
        log.warning(
            "Reading the monthly file of %s in the data folder instead of the history.",
            source.period,
        )
    return source


_RANGE_FLAGS = ("--from", "--to", "--from-date", "--to-date")
_SESSION_FLAGS = ("--year", "--view", "--sql-file")

COMMANDS = {
    summary: ("data",),
    columns: ("data",),
    sql: ("data", "sql"),
    query: ("data", "name", "--set", "--out"),
    export_importer: ("data", "out", "search", "--tariff"),
    export_tariff: ("data", "out", "prefix"),
    month_table: ("data", "out", "--month"),
    watchlist: ("data", "out", "--file"),
    demo: ("history", "out"),
    explore: (
        "data",
        "out",
        "--importer",
        "--tariff",
        "--origin",
        "--office",
        "--regime",
        *_RANGE_FLAGS,
        *_SESSION_FLAGS,
    ),
    dashboard: ("data", "out", "--stored"),
}
