"""Scan settings and the executor-side logic that builds the next request from a response."""
