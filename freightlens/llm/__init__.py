"""LLM training data from web archives: extraction, filtering, deduplication and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed, not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
