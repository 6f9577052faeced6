"""Dashboard dataset, build metrics and per-sheet queries."""
