"""Text preprocessing for language model training: archives, filtering, deduplication, tokenization and packing."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
