"""Operators for preparing large text corpora for language-model training.

Their Python functions travel to the executors by value, so that the package
has to be installed on the driver only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
