"""Corpus preparation for language model training: filtering, deduplication, redaction, tokenization and archiving.

Spark handles partitioning and shuffling, while NumPy or Arrow kernels process a bounded slice of rows at a time.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so that this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
