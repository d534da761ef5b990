"""Operators: cleaning, joins, aggregates, profiling, quality checks and models."""
