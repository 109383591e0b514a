"""Context, explanations and overviews for analysts triaging anomalies."""
