"""Text corpus preparation for language-model training: cleaning, deduplication, search, mixing and packing.

Operators take and return DataFrames. ``queries`` applies them to a dataset folder and ``stages`` chains them.
No operator fails on invalid UTF-8; character-level operations decode invalid bytes as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle the code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
