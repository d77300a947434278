"""Operators that prepare text corpora for training language models.

They read a document's integer ``doc_id`` and its ``text``. Unless an operator says otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Every input row produces one output row. Duplicate rows get identical results, and ids may be null or non-unique.
- Other columns pass through. An input column with the same name as an output column is overwritten.
- An empty input returns an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with task closures, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
