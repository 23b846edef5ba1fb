"""Spark jobs that catalog, store, validate, archive and regroup medical images."""

import sys

from pyspark import cloudpickle

# Pickle the helpers used in Python tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
