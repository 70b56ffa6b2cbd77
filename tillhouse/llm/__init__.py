"""Operators that turn raw pages and documents into training data for language models.

Every operator takes and returns DataFrames. Documents have the columns ``doc_id`` and ``text``; see
``README.md`` in this folder for an overview, and :mod:`tillhouse.llm.queries` for predefined jobs.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with task closures, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
