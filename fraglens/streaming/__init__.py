"""Structured Streaming jobs over the result feed and the fetch log."""
