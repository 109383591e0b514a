"""Metrics for designing rules and sizing baselines."""
