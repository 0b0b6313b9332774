"""Streaming jobs that handle late data, redelivered rows and restarts without data loss or duplication."""
