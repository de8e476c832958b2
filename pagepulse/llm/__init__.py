"""Operators that prepare text corpora for training language models.

Unless documented otherwise, every document operator follows these conventions:

- It requires an integer ``doc_id`` and a ``text`` column, and returns one row per input row:
  ``doc_id``, its result columns, and the full input row as the ``document`` struct. Extra input
  columns therefore pass through regardless of their names; ``select("document.*")`` restores them.
- Null text is treated as empty, text is never truncated, and empty input gives an empty result.
- Rows with the same id and text are treated as one document and all receive the same results.
- Documents are ordered by id, nulls last. Different texts with the same id are separate
  documents, ordered by a hash of the text.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
