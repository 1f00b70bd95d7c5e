"""Prepare text for training language models: filter, deduplicate, label, format and pack it.

The operators take and return DataFrames. ``queries`` applies each of them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
