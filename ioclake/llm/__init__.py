"""Operators that prepare text corpora and embeddings for language-model training."""

import sys

from pyspark import cloudpickle

# Ship this package's functions with the tasks, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
