"""Ingest reports from the publisher's download page into typed monthly files."""
