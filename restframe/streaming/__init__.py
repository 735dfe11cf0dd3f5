"""Structured Streaming readers for the ``rest`` source, and restartable streaming jobs."""
