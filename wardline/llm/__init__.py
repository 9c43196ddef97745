"""Prepare text corpora for language-model training: filter, deduplicate, pseudonymise, mix, count and pack.

The operators take and return DataFrames. Documents require ``doc_id`` and ``text`` columns; vectors require
``vec_id`` and ``embedding``. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
