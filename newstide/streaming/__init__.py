"""Structured Streaming jobs that process the files delivered every 15 minutes."""
