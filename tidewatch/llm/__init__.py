"""Preparation of language-model training data: scoring, joining, mixing, tokenising and indexing documents."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks that run them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
