"""Text corpus preprocessing for language-model training.

Text operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as empty, texts are processed in full regardless of length, every
input row yields one output row even if its id is null or duplicated, and other columns are never
read, whatever their names. ``queries`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
