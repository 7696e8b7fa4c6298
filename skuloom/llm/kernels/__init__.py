"""NumPy kernels that the corpus operators run inside Spark tasks on partitioned batches.

These modules import only each other and are pickled by value with the tasks that use them.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
