"""Spark data processing jobs for fine-tuning a language model on named entity recognition.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``sources`` handles I/O, ``models``
covers tokenization and training, ``streaming`` processes files as they arrive, and ``plans`` composes them into jobs.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
