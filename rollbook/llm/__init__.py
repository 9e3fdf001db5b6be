"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with ``doc_id bigint`` and ``text string``. A *word* is a
run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.

Unless documented otherwise, an operator returns one output row per input row, including
duplicates, so empty input produces empty output. Texts are never truncated, whatever their length.
Extra columns are passed through; any that share a name with an output column are overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
