"""Operators that prepare a text corpus for training a language model.

Input rows are documents with an integer ``doc_id``, a ``text`` and any other columns. Unless
documented as a filter, each operator returns one row per input row, preserving duplicates. An
output column overwrites an input column of the same name; no other column names are reserved.
Invalid UTF-8 bytes are read as the Unicode replacement character.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
