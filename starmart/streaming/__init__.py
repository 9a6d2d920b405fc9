"""Structured Streaming jobs over a landing folder of line files."""
