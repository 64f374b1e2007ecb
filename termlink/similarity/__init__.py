"""Scoring pairs of strings, and finding the similar pairs of two tables.

``pairs`` scores given pairs, ``index`` joins at a high cutoff and ``nearest`` finds the best
partners however weak they are. ``kernel``, ``measures`` and ``bounds`` run inside their tasks.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the scoring code with them, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
