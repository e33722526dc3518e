"""Preparation of training data: search, cleaning, de-duplication, mixing and sharding of text corpora.

Functions of this package that run in Python workers are sent to them whole,
so executors need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
