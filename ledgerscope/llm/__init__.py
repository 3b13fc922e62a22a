"""Operators that turn a document corpus into language-model training data.

Functions of this package that run inside Python workers are pickled by value,
so executors need neither a copy of the package nor a shared folder to import
it from.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
