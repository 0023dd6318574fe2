"""Preparing text corpora for language-model training: filtering, removing
copies, mixing, packing and archiving documents.

Every operator takes DataFrames and returns DataFrames.  Functions that run
in Python workers travel by value, so executors need Spark's Python
packages but no copy of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
