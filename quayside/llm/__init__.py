"""Operators that turn raw pages and documents into training data for language models.

Documents require ``doc_id`` and ``text`` columns; pages require ``page_id``, ``url`` and ``html``. Reports ignore
extra columns and filters pass them through unchanged, regardless of name. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
