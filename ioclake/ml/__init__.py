"""The severity classifier: features, exact split, forest, evaluation, model store."""

import sys

from pyspark import cloudpickle

# Ship this package's functions with the tasks, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
