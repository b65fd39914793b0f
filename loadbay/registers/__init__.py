"""Persistent tables that are loaded incrementally across runs.

Loads overlap and may be rerun, so every job in this package is idempotent.
"""
