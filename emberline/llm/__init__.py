"""Operators that prepare a text corpus for training language models.

They take DataFrames, read only the columns that they name, and store intermediate tables under
``spark.checkpoint.dir``. ``jobs`` applies each of them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
