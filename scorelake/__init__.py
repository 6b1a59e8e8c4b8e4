"""Spark pipelines that build fact tables, regression models and score predictions from stored basketball web pages."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize executor-side helpers by value, so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
