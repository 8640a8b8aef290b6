"""Operators that prepare text corpora for training language models.

Their Python functions are sent to executors by value, so executors need the
libraries named in the README but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
