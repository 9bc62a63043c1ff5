"""Operators that prepare text corpora for training language models. The rest of the library doesn't use them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship its code with each task, so executors need only the third-party packages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
