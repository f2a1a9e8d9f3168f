"""Structured Streaming jobs over snapshot files as they land."""
