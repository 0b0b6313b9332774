"""Operators that prepare text for training language models. The rest of the library does not depend on them.

Each operator reads only its documented columns, so extra columns cannot cause name collisions.
"""

from pyspark import cloudpickle

import facetrank

# Pickle this package by value so that executors only need third-party dependencies installed.
cloudpickle.register_pickle_by_value(facetrank)
