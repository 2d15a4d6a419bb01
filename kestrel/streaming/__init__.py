"""Structured Streaming jobs with restartable state."""
