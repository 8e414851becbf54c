"""Structured Streaming jobs over the change messages."""
