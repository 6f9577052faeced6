"""Batch jobs and reports, organized by subject area.

Each package contains modules that operate on DataFrames or paths, a ``queries`` module that runs them against a
data directory, and an ``expected_sql`` module with independent reference queries for the tests.
"""
