"""Operators that prepare a text corpus for training language models.

Input documents are rows with an integer ``doc_id`` and a ``text`` column. A word is a run of
characters other than space, tab and the ASCII line breaks. Operators that return their input rows
preserve the other columns, except that a result column overwrites one with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
