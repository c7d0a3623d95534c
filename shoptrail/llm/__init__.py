"""Prepare a text corpus for language model training: filter, deduplicate, mix and pack.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They
all follow these rules, in addition to any in their own docstrings:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- A null ``doc_id`` sorts last. Rows with duplicate ids each keep their own result.
- Other columns are passed through, unless a result column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this code with task closures so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
