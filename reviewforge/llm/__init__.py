"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Ship these functions to Python workers by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
