"""Operators that turn crawled pages and documents into training data for language models.

Document tables have an integer ``doc_id`` and a ``text`` column; page tables have ``page_id``, ``url`` and
``html``. Any of these may contain nulls or duplicates. Operators read only their documented columns, so extra
columns may have any name: reports omit them, and filters pass them through unchanged. Empty input produces
empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
