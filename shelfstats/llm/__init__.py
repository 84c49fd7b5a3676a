"""Prepare text for language model training: score, deduplicate, clean, pack and shard documents.

Operators take a DataFrame of *documents* with ``doc_id`` and ``text`` columns. Unless a module states otherwise:

- Null text is treated as empty. Text is never truncated, regardless of length.
- Each input row produces its own result, so duplicate rows and null ``doc_id`` values are preserved.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect a result, regardless of name. Filters pass them through, and reports drop them.

Intermediate tables are written to the session's checkpoint folder, so losing an executor reruns only its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
