"""Operators that prepare text and embeddings for training language models.

Each module holds one operator.  Functions that run on executors are shipped by
value, so workers need numpy and pyarrow, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
