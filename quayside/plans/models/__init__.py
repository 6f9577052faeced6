"""Models built on the history: importer profiling, missing-data estimation and forecasting."""
