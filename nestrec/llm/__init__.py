"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to a folder of tables.
Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Task code of all modules here travels by value, so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
