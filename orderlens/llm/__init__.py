"""Operators that prepare a text corpus for training: filters, duplicate removal and tokens."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, which need no copy of it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
