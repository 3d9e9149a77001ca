"""Structured Streaming queries that incrementally update the stores and resume from checkpoints."""
