"""Kernels that process Arrow batches inside a task. Text kernels expect lowercase input.

Spark partitions the rows and combines the task results; see `reviewlens.operators`.
"""

import sys

from pyspark import cloudpickle

# Pickle these functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
