"""Kernels that process bounded Arrow batches within a task. Input text must not be null.

Spark handles partitioning the input and shuffling and combining the task outputs.
"""

import sys

from pyspark import cloudpickle

# Serialize the kernels with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
