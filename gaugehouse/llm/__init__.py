"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and lives in its own module. ``jobs`` applies them to a directory
of tables. Nothing else in the library depends on this package.

Operators ignore input columns they do not reference, so extra columns cannot collide with their
intermediate columns. Operators that pass input columns through overwrite any that share a name
with a column they add.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
