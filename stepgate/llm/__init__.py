"""Operators that prepare a corpus for training a language model.

Documents are rows with `doc_id` and `text` columns. Other columns pass through, unless an output
column of the same name overwrites them. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
