"""Data quality checks that validate the history against the assumptions of the value reports."""
