"""Operators that turn raw documents, pages and conversations into training data for language models.

Unless noted otherwise, documents are passed as a DataFrame with a bigint ``doc_id`` and a string ``text``. Null text
is treated as empty, text of any length is processed in full, and empty input produces empty output. Other columns
may have any name: they are never read, and operators that retain input rows pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
