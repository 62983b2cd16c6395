"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

Operators take DataFrames and read only the columns they need, so extra columns don't affect them.
``jobs`` applies each operator to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and needn't be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
