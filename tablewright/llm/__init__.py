"""Operators that prepare text collections for language-model training.

Each module holds one operator with a general interface over any DataFrame of
texts, and at its end a small query that applies it to one folder of tables.
Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks that run them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
