"""Structured Streaming jobs and incremental loads of the shop feed."""
