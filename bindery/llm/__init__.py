"""Text corpus preprocessing for language-model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, each returns one row per input row, treats null text as empty, accepts null and duplicate
IDs, ignores all other columns regardless of name, and returns an empty result for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
