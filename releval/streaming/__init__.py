"""Structured Streaming versions of the request-log jobs."""
