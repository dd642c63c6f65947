"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. ``queries`` applies each operator to a directory of tables.

Operators never truncate a text or split it across tasks. Their intermediate arrays use tens of bytes per input
byte, so a Python worker needs that multiple of the longest text in memory. Texts of 20 MB are tested.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
