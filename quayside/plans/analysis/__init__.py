"""Analyses of the import history: summaries, totals, rankings, taxes, prices and approximate aggregates."""
