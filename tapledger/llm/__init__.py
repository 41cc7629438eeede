"""Text preprocessing for LLM training: filtering, deduplication, redaction, formatting and packing.

Nothing else in the library depends on this package. Its operators take documents as a DataFrame with an integer
``doc_id`` column and a ``text`` column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
