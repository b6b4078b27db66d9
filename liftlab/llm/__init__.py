"""Text preparation for language model training: scans, deduplication, decontamination, mixing and token files.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Nothing else in the library depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that task code ships with the job and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
