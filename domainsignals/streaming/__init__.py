"""Structured Streaming jobs over a folder of feed files."""
