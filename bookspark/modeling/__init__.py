"""Build a modeling dataset from features: splitting, encoding, scaling and feature evaluation."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not its source files.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
