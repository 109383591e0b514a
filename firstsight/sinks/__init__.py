"""Sinks for job results and state. Existing files are never overwritten or deleted."""
