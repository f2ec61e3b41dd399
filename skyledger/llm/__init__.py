"""Text corpus preprocessing for language model training: filtering, deduplication and packing.

Operators take a DataFrame of documents with ``doc_id`` (integer) and ``text`` columns. They read
no other columns unless documented, so extra columns can have any name. Empty input produces an
empty result with the usual schema. Text is always processed in full, without truncation.

Row-level operators return one row per input row, regardless of its ID. Cross-document operators
apply ``documents.deduplicate_by_id`` first.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
