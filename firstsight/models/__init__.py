"""Learned models that rank anomalies."""
