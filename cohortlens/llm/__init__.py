"""Prepare text corpora for language-model training: extract, label, scrub, deduplicate and mix."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
