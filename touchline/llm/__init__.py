"""Text corpus preparation for language model training: deduplication, filtering, search, mixing and packing.

Documents are rows with an integer `doc_id` and a `text` column. Unless an operator documents otherwise,
null text is treated as empty, null ids sort last, empty input produces empty output, and
extra columns pass through unless overwritten by an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
