"""Structured Streaming jobs over rating and review files as they arrive."""
