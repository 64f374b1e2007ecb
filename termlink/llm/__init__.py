"""Text corpus preparation for language-model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, read only the columns
that they specify, and return a DataFrame. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
