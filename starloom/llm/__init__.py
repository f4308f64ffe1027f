"""Text preprocessing for language model training: cleaning, deduplication, search, mixing and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
