"""Operators that turn web pages, documents and embeddings into LLM training data.

Task code is pickled by value and shipped to the executors with each job, so this package only
needs to be installed on the driver.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
