"""Streaming jobs that incrementally update counts, rankings, episodes and alerts."""
