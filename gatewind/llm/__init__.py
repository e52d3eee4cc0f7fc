"""Operators for preparing a text corpus for LLM training. The rest of the library does not import this package.

A document is a row with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- every input row gets a result, including duplicates and rows with null IDs, and empty input produces empty output;
- extra columns do not affect the result, and are overwritten if their names collide with output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and executors only need its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
