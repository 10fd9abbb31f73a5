"""Operators that turn a web crawl into training data for language models.

Each works on a table of documents with the columns ``doc_id`` and ``text``. Nothing else in the
library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
