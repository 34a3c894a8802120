"""Alignment, quality control and geospatial summary of research-flight data on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few NumPy helpers that run on executors are serialised with each task,
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
