"""Firstsight: detect key combinations in event logs that were not seen in the past month."""

__version__ = "0.1.0"
