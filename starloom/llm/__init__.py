"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame with `doc_id` and `text` columns and
returns one row per input row, so empty input produces empty output. Other columns pass through,
including nulls. An input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
