"""Structured Streaming jobs and exactly-once publishing of their results."""
