"""NumPy kernels that run inside Spark tasks, on one Arrow batch or cell at a time.

The kernels are pickled by value, so executors need NumPy and PyArrow installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
