"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame of documents with the columns `doc_id` and `text`, and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Each input row gets its own result, even if its id is null or duplicated. When choosing between documents,
  the smallest id takes precedence and null ids sort last.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. An input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
