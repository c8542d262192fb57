"""Operators that prepare text for training language models.

Each module is one operator: a function from DataFrames to DataFrames, and a
job that reads ``<folder>/<table>.parquet`` and runs the operator over it.
Functions that run in Python workers are sent to them by value, so the workers
need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
