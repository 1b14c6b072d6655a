"""Text corpus preparation for language model training: filter, deduplicate, score and pack.

Every operator reads the ``doc_id`` and ``text`` columns and treats null text as an empty string.
Operators that analyse documents return only ``doc_id`` and their result columns, which avoids name
collisions with other input columns. Those that filter or rewrite documents keep the input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
