"""Corpus jobs for language-model training data: archives, filters, deduplication, scoring, encoding."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the workers with their code, so workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
