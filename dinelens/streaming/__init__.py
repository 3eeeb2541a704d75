"""Structured Streaming jobs that incrementally update tables."""
