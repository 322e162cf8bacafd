"""Operators that prepare a text corpus for training language models.

Inputs are DataFrames of documents (``doc_id``, ``text``, and where needed ``lang`` and ``source``),
vectors (``vec_id``, ``embedding``) or pages (``url``). Extra columns may have any name, but are
overwritten if they collide with an operator's output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
