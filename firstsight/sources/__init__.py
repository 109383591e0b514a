"""Readers for event tables, rule files, source configurations, watermarks and analyst verdicts."""
