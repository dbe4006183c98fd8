"""Domain-abuse analytics on Spark: ingest DNS measurements, detect lookalike domains and generate reports."""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions that run in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
