"""Text corpus preprocessing for language model training.

Operators take a DataFrame with `doc_id` and `text` columns. Those that add columns overwrite any input
column of the same name and preserve the rest. Filters return the input columns unchanged.

Executor-side code is pickled by value, so executors need NumPy, PyArrow, xxhash and tokenizers
installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
