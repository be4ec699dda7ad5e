"""Preparation of text corpora for language-model training.

Each module holds one operation on a DataFrame of texts. Text is always taken
whole; what has to be compared across texts travels as hashes, so that shuffles
stay smaller than the text itself.

Functions that run in Python workers are sent there with their code, so the
executors need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
