"""Raw message streams: decoding, routing, rejects, alerts, fan-out and the checkpointed run."""

import sys

from pyspark import cloudpickle

# Ship this package's functions with the tasks, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
