"""A flight-traffic warehouse on Spark: raw feed files to Silver, star schema, marts and reports."""

import sys

from pyspark import cloudpickle

# Pickle the helpers used in Python tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
