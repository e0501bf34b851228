"""Operators that prepare a text corpus for training language models.

The top-level modules are Spark jobs. `kernels` contains the NumPy routines that their tasks run
on one bounded batch at a time, and `common` contains the Spark steps shared between jobs.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
