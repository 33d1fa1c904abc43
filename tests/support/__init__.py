"""Shared test utilities: a small edge-case dataset, brute-force reference models and result comparison helpers."""
