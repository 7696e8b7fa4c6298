"""Python kernels that run on executors and process each partition's Arrow batches.

These modules import nothing from the rest of the package and are pickled by value with the tasks
that use them, so executors need NumPy and PyArrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
