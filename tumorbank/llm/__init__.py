"""Operators that turn a raw text corpus into training data: filtering, de-duplication, mixing and formatting."""

import sys

from pyspark import cloudpickle

# Functions of this package run inside Spark's Python workers. They travel with the job, so the package need not be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
