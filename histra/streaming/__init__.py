"""Structured Streaming jobs over arriving sentence records."""
