"""Customs-import analytics on Spark: ingest monthly reports into a history table and analyse it."""

from quayside.errors import JobError
from quayside.session import build_session
from quayside.sources.tables import load_history, load_table

__all__ = ["JobError", "build_session", "load_history", "load_table"]
