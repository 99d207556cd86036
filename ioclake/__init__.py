"""ioclake: threat-intelligence feeds, history, classifier and block lists on Spark.

Subpackages: ``sources`` (reading), ``operators`` (flattening, normalising,
deduplication, reports, block lists), ``ml`` (features, split, forest, model
store), ``sinks`` (run-keyed writes), ``plans`` (end-to-end runs),
``streaming`` (the Structured Streaming run) and ``jobs`` (each job over a
folder of tables).
"""

__version__ = "0.1.0"
