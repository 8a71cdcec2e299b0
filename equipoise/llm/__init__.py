"""Operators that turn a text corpus into training data for language models.

Each operator has its own module and works on DataFrames; ``queries`` applies them to the
corpus tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Ship this code with each task, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
