"""Operators that turn a raw text corpus into training data for language models.

Each module implements one operator as DataFrame transformations, and `queries` applies them to the
tables in a directory. All operators follow the same conventions:

- Document text is in the `text` column and IDs are in `doc_id`.
- An operator that adds columns preserves every input row and column. An input column with the same
  name as an output column is overwritten; no other name collisions can occur.
- IDs may be null or duplicated. Each input row is treated as a separate document.
- Tasks process slices of a few megabytes of text, or a single document if it is larger.
- Data that is read twice is staged in the cluster's shared directory to tolerate executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
