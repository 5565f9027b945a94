"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with a `text` column and, where a row identifier is needed, a bigint `doc_id`.
Operators that add columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task, so the package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
