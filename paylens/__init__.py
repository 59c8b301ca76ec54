"""Compensation and job-market analytics on Spark DataFrames.

Functions of this package that run inside Python tasks (the p-value step of
the hypothesis tests, kernel sums, tree attributions) are shipped by value,
so executors need no installed copy of the package.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
