"""Preparing text, pages and vectors for training language models.

Task-side functions of this package travel to the executors with each task,
so the package needs no installation there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
