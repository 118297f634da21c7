"""Structured Streaming jobs that process the till message feed."""
