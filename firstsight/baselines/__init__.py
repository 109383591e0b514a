"""Build, store and maintain baselines of known keys."""
