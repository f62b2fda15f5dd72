"""Map the wildland-urban interface with Apache Spark."""

import sys

from pyspark import cloudpickle

from emberline.config import DEFAULT_CONFIG, Config, InvalidConfigError

# Pickle UDFs by value so that this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["DEFAULT_CONFIG", "Config", "InvalidConfigError"]
