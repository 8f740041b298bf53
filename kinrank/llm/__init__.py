"""Preparing text, page and embedding collections for training language models."""

import sys

from pyspark import cloudpickle

# Functions travel to the executors whole, so that these need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
