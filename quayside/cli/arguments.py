"""Shared argument definitions, so that each argument behaves consistently across commands."""

from argparse import ArgumentTypeError
from datetime import date

from quayside.functions.periods import validate_period
from quayside.plans.explorer.session import VIEW_NAMES
from quayside.streaming.runner import FILES_PER_BATCH


def _parse_period(text: str) -> str:
    try:
        return validate_period(text)
    except ValueError as exc:
        raise ArgumentTypeError(str(exc)) from exc


_PERIOD_OPTIONS = {"type": _parse_period, "metavar": "YYYYMM"}
_DATE_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_REPEATABLE_OPTIONS = {"action": "append", "default": []}

ARGUMENTS = {
    "data": {"help": "data folder with impo.parquet and the code tables"},
    "history": {"help": "path of the history"},
    "archives": {"help": "folder with the YYYYMM.zip archives"},
    "reports": {"help": "folder with the impo_YYYYMM.lst reports"},
    "monthly": {"help": "folder with the impo_YYYYMM monthly files"},
    "folder": {"help": "a history, or a folder of outputs"},
    "items": {"help": "path of the table of items"},
    "parquet": {"help": "a history in plain Parquet"},
    "out": {"help": "folder to write to"},
    "name": {"help": "name of the query, such as top_importers"},
    "sql": {"help": "Spark SQL over the relation impo"},
    "search": {
        "help": "part of an importer's name; _ stands for one character and %% for any run"
    },
    "prefix": {"help": "start of a tariff code"},
    "--from": {"dest": "first", "help": "first month", **_PERIOD_OPTIONS},
    "--to": {"dest": "last", "help": "last month", **_PERIOD_OPTIONS},
    "--from-date": {
        "dest": "first",
        "help": "take the months that begin on or after this day",
        **_DATE_OPTIONS,
    },
    "--to-date": {
        "dest": "last",
        "help": "take the months that begin on or before this day",
        **_DATE_OPTIONS,
    },
    "--only": {
        "help": "just this month; may be repeated",
        **_PERIOD_OPTIONS,
        **_REPEATABLE_OPTIONS,
    },
    "--month": {"help": "the month, by default the latest", **_PERIOD_OPTIONS},
    "--force": {"action": "store_true", "help": "replace what is there already"},
    "--monthly-dir": {"help": "folder for the monthly files"},
    "--keep-monthly": {
        "action": "store_true",
        "help": "keep the monthly files once the history is published",
    },
    "--keep-reports": {"metavar": "FOLDER", "help": "keep the unpacked reports there"},
    "--file": {"help": "watchlist text file, by default the table watchlist_lines"},
    "--importer": {"help": "part of an importer's name"},
    "--tariff": {"help": "start of a tariff code"},
    "--origin": {"help": "code of the country of origin"},
    "--office": {
        "help": "code of a customs office; may be repeated",
        **_REPEATABLE_OPTIONS,
    },
    "--regime": {
        "help": "regime type such as IC04; may be repeated",
        **_REPEATABLE_OPTIONS,
    },
    "--out": {
        "help": "folder for the whole result as Parquet, and for whatever the query stores"
    },
    "--set": {
        "dest": "settings",
        "metavar": "NAME=VALUE",
        "help": "a query's parameter; may be repeated",
        **_REPEATABLE_OPTIONS,
    },
    "--view": {
        "choices": VIEW_NAMES,
        "help": "a view to show, by default all; may be repeated",
        **_REPEATABLE_OPTIONS,
    },
    "--year": {
        "type": int,
        "help": "read this yearly file of the data folder; may be repeated",
        **_REPEATABLE_OPTIONS,
    },
    "--sql-file": {"help": "an edited selection to run instead of the filters"},
    "--stored": {
        "help": "folder with a dataset built before, to be used instead of the history"
    },
    "--files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "the most files in one batch",
    },
}
