"""Spark jobs that describe a device's connectivity around each order dispatched to it."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
