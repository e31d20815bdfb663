"""Analytics for Apache Spark event logs, run on Spark itself.

``sources`` read files into DataFrames, ``operators`` and ``models`` analyze them,
``sinks`` write the results, and ``jobs`` and ``streaming`` orchestrate these steps.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so that helpers used inside tasks are serialized with the task and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
