"""Operators that turn a raw text corpus into training data for language models.

Operators take and return DataFrames. Those that evaluate or annotate rows keep every input row and add their output
columns, overwriting any input column with the same name. All other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
