"""The explorer: optional filters on the history, with KPI cards, time series and tables for the matching items."""
