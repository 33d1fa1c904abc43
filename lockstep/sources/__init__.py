"""Readers and writers for tables, supplier feeds, staged cohorts and results."""
