"""Analytics for new stock listings on Spark: ingestion, features, statistics and return models."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the helpers that run in Python workers by value, so executors do not need this package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
