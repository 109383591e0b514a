"""Graph-based anomaly analysis."""
