"""Continuous loads and reports fed by arriving export files (Structured Streaming)."""
