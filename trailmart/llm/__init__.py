"""Corpus preprocessing for LLM training: filtering, deduplication, scanning and tokenization.

Operators take a DataFrame of documents with `doc_id` and `text`, and fall into two groups.

Per-document operators are named `with_...`. They preserve every row, including duplicates and rows
with a null id, and add columns, overwriting any existing columns with the same names.

Operators that compare documents with each other or with a benchmark return a new DataFrame keyed by
`doc_id` and ignore all other input columns. They drop rows with a null id and deduplicate by id,
keeping the lexicographically greatest text.

All operators treat null text as empty, never truncate long text, and return an empty result for
empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
