"""Operators that turn a raw corpus into training data for language models.

All operators follow the same conventions:

- Columns are selected by name, and extra columns have no effect. When an operator passes its input
  columns through, an output column replaces any input column of the same name.
- Null text is treated as an empty string, and input text is never truncated.
- Intermediate results are written to the shared directory, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
