"""Credit-risk features, models and hyperparameter searches as Spark jobs.

``functions``, ``operators``, ``ml`` and ``tuning`` are general building blocks over DataFrames.
``sources``, ``plans`` and ``streaming`` apply them to a consumer lender's tables.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
