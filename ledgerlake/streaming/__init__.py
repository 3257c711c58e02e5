"""Structured Streaming jobs that update the lake as files and requests arrive."""
