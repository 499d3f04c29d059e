"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. ``corpus`` defines the edge-case handling
shared by all operators, and ``queries`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
