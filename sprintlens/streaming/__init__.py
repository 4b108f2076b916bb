"""Structured Streaming jobs for the daily load."""
