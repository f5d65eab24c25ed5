"""Text preprocessing for language-model training: extraction, filtering, deduplication, scoring and tokenization.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
