"""Text preparation for LLM training: filtering, deduplication, scoring and mixing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. There are two kinds of operator:

* Row-level operators keep every row and column and append their result columns. An existing column
  with the same name as a result is overwritten.
* Cross-document operators return one row per ``doc_id``, as defined by
  ``corpus.deduplicate_by_id``, and ignore columns that they do not reference.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
