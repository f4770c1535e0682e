"""Training-data operators over tables of documents, URLs and embeddings.

The functions that run inside Spark's Python tasks are sent by value with
the job, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
