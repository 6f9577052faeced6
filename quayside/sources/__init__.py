"""Readers and writers for raw reports, archives, the stored history, lookup tables and exports."""
