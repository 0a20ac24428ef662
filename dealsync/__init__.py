"""Sync deals from multiple branch databases to a follow-up sheet using Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
