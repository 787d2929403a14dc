"""Prepare a text corpus for language-model training: filter, deduplicate, pack and shard it.

The operators take documents with the columns ``doc_id`` (an integer) and ``text``. Unless
documented otherwise, null text is treated as empty, every input row (including duplicates) produces
one output row, empty input produces an empty result, and output columns overwrite input columns
of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
