"""Text preprocessing for language model training: filtering, deduplication, scanning, tokenisation and sharding.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with each job,
so executors need NumPy, pandas, PyArrow, ``tokenizers`` and ``xxhash`` installed, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
