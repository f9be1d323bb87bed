"""Trunkline: a telecom operations lakehouse on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value the few helpers that run in Python tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
