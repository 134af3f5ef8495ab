"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames. Unless a docstring says
otherwise, an operator reads only the columns it names, so further columns of
any name are allowed, a null text counts as an empty one, and an empty table
gives an empty result.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so that executors
# need this package's libraries but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
