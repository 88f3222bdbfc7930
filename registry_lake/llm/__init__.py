"""Operators for preparing training text: tokens, packing, archives, duplicates, search.

Importing this package has Spark ship its functions to the executors by value, so their Python
workers need the third-party libraries but no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
