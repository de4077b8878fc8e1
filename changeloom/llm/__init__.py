"""Cleaning, scoring and mixing of text corpora for language model training.

Every operator takes a DataFrame of documents with a ``text`` column and, where documents are
compared or ordered, an integer ``doc_id``. Extra columns are ignored or passed through, and any
with the same name as an output column are overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
