"""Spark jobs that compare how well two credit scores predict mortgage delinquency."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
