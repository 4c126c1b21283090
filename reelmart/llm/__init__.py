"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its executor-side code is pickled by value and shipped with each
job, so executors need NumPy, PyArrow and the other third-party dependencies, but not the library itself. For this to
work, executor-side code lives in dedicated functions and classes that reference no library code outside this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
