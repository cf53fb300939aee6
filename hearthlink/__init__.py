"""Reconcile, ingest and link household-survey data on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so executors need pandas and pyarrow but
# don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
