"""Structured Streaming versions of the page jobs."""
