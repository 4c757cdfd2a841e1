"""Operators that prepare a text corpus for training language models; see README.md in this folder.

Functions that run in tasks are pickled by value, so executors don't need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
