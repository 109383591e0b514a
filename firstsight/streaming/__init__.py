"""Streaming versions of the detection and baseline jobs."""
