"""Operators that turn a raw text corpus into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value, so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
