"""Sinks: stored tables and external databases."""
