"""Operators that prepare text corpora and embeddings for model training."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks that call them, so executors
# need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
