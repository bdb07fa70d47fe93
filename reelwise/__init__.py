"""Ratings analytics and movie recommendation on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the package by value so that the NumPy helpers used in tasks are serialized with them
# and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
