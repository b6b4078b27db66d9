"""NumPy kernels for numerical steps that Spark SQL cannot express, run on Arrow batches in executor tasks.

Spark cleans, groups, joins and partitions the data, which bounds each kernel's input to one block of a population or
one value per day of a series.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
