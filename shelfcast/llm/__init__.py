"""Operators that prepare text corpora for language-model training.

Every operator takes and returns Spark DataFrames. The array work inside tasks
travels with the tasks, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
