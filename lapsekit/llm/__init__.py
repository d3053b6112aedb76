"""Preparation of text corpora for language-model training: search, filtering, deduplication and packing."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so a cluster
# needs numpy and pandas there but no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
