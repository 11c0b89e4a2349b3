"""Machine-failure analytics on Spark, from sensor data ingestion to model serving and monitoring."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the library by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
