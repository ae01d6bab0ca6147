"""Fault-tolerant Structured Streaming jobs that incrementally update pickup statistics."""
