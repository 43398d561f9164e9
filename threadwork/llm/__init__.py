"""Operators for preparing text corpora for language-model training.

Functions of this subpackage that run in Python workers are shipped by value,
so executors need numpy and pyarrow but no copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
