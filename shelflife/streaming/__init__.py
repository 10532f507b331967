"""Structured Streaming jobs that update tables incrementally as orders and clicks arrive."""
