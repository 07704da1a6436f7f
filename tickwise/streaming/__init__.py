"""Structured Streaming jobs: the analyzer, the signal job and the feeds."""
