"""Text corpus preprocessing for language model training.

Operators take DataFrames of documents (with `doc_id` and `text`) or web pages. Each operator's
docstring describes how it handles nulls and duplicate rows. All operators follow these rules:

- Input text is never truncated, and null text is treated as an empty string.
- Empty input produces an empty result with the usual output schema.
- Extra columns may have any name. Passthrough columns are left unchanged, except that an output
  column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
