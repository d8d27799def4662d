"""Structured Streaming jobs over incrementally landed fact files."""
