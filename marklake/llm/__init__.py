"""Operators that turn crawled text into training data for language models.

Nothing else in the library imports this package. Its NumPy kernels are pickled by value and shipped
with each job, so the package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
