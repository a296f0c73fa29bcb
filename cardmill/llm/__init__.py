"""Corpus preparation for language-model training: cleaning, deduplication, scoring, mixing and formatting.

A documents table has an integer `doc_id` and a `text` column. Throughout the package, null text is treated as
empty, null ids are preserved, and empty input produces empty output. Operators that add columns overwrite any
with the same name and preserve the rest; other operators read only the columns they specify.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
