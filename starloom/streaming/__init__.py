"""Incremental and streaming loads of arriving log files."""
