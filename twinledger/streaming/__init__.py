"""Structured Streaming jobs that keep status and comparison results up to date."""
