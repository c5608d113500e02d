"""Reusable operators: filters, song matching, keys, keyed merges, sinks and checks."""
