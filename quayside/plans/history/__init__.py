"""Jobs that build and update the history table and its derived tables."""
