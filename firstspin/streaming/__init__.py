"""Structured Streaming jobs that process responses as they land."""
