"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a string ``text``. A word is a run of characters
other than space, tab, line feed, vertical tab, form feed and carriage return. Operators select only
the columns they need, so extra columns may have any name. Nothing else in the library depends
on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
