"""Streaming jobs over the failure log."""
