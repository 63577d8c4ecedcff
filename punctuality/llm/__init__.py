"""Operators that prepare a text corpus for language model training.

Each takes a DataFrame of documents and returns it with additional columns; see ``documents`` for shared conventions.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
