"""Prepare text and embeddings for language model training.

The operators take DataFrames of documents (``doc_id``, ``text`` and, for some, ``source``), vectors
(``vec_id``, ``embedding``), pages (``url``, ``html``) or chat turns (``conv_id``, ``turn``,
``role``, ``text``). Additional columns may have any name, but are overwritten by output columns of
the same name. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
