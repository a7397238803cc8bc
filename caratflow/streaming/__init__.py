"""Structured Streaming jobs over landed event lines."""
