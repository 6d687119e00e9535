"""Continuous versions of the loads and alerts, on Structured Streaming file sources."""
