"""Clickmill: load, clean, merge and analyse web hits and sessions on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize task functions by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
