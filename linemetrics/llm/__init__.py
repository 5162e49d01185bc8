"""Prepare text corpora for language model training.

Operators take and return DataFrames. A document has an integer ``doc_id`` and a ``text``. Unless an
operator documents otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Every row gets its own result, even if its id is null or duplicated.
- Other columns pass through. A result column replaces any input column of the same name.
- Empty input produces an empty result with the usual schema.
- Texts are never truncated, regardless of length.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
