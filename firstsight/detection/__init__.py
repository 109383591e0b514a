"""The detection job and the rules that build on it."""
