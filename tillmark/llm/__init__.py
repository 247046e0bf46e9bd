"""Operators that prepare text corpora and embeddings for training language models.

The operators take and return DataFrames or columns; ``jobs`` applies each of them to a folder of tables.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
