"""Operators that turn raw text into training data for language models. Nothing else in the library depends on them.

All operators accept empty tables and texts of any length, without truncation. Null text is treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need the third-party packages installed, but not this one.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
