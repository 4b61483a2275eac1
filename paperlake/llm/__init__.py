"""Operators that turn a raw text corpus into training data for language models.

A *document* is a row with a bigint `doc_id` and a string `text`. Unless documented otherwise,
operators treat null text as empty, return one output row per input row and preserve extra columns.
An input column with the same name as an output column is overwritten. Texts are never truncated,
and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
