"""Operators for preparing language-model training text at scale.

The functions that run inside tasks travel with the tasks themselves, so
executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
