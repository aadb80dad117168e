"""Structured Streaming jobs that incrementally update tables from new files and the live feed."""
