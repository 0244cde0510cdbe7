"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents (``doc_id`` and ``text``) or vectors and returns a DataFrame.
The rest of the library doesn't depend on this package. See README.md in this directory for details.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
