"""Preparation of training text: one module per operator, each with a query over a data folder.

Functions that run in Spark's Python workers travel with the job, so executors need
numpy, pyarrow, regex and xxhash, but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
