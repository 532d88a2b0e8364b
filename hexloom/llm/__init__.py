"""Operators that prepare a text corpus for training a language model.

A *documents* table has an integer ``doc_id`` and a ``text`` column; mixing also reads ``source``.
Operators that add columns overwrite existing columns of the same name and preserve all others.
Nothing else in Hexloom imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
