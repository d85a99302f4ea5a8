"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, null text is treated as empty, every input row gets a result even if its ID is null or
duplicated, extra columns are ignored regardless of name, and empty input produces empty output.
Texts are never split, so a task's memory usage is proportional to its longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
