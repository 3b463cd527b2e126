"""Spark jobs for power-grid telemetry in the IEEE C37.118 format."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the helpers that run in Python workers are serialized with their tasks.
# Executors need numpy, pandas and pyarrow, but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
