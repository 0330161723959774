"""Operators that prepare a text corpus for training a language model.

Documents are rows with ``doc_id`` and ``text`` columns. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
