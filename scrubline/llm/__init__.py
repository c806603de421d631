"""Text corpus preparation for LLM training: filter, deduplicate, redact, mix, pack and search.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
