"""Operators that turn raw documents, pages and vectors into training data."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the jobs, which then need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
