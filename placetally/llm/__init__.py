"""Text corpus preparation for language model training.

Operators take a DataFrame of documents with a ``text`` column; most also use ``doc_id``. Those that
add columns preserve all input rows and columns, except that an added column replaces an input
column of the same name. ``jobs`` runs each operator on a folder of tables. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
