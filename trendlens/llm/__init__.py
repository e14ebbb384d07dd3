"""Operators that turn a corpus of documents into training data for language models.

A *document* is a row with a ``doc_id`` and a ``text``. Nothing else in the library depends on this
package. Operators that add columns overwrite input columns of the same name and preserve the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
