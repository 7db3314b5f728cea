"""Text preprocessing for LLM training: extraction, filtering, deduplication, redaction, mixing and tokenization.

Each operator takes and returns DataFrames. `queries` applies them to a folder of tables with production settings.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
