"""Executor-side Python functions for work that Spark's built-in functions cannot do.

These modules import nothing else from the library and access storage through PyArrow filesystems.
"""

import sys

from pyspark import cloudpickle

# Serialize this code with each task so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
