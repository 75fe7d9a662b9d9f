"""Operators that prepare text corpora for training language models.

Each module holds one operator over plain DataFrames; ``queries`` runs them
over a folder of corpus tables. Python code that runs in tasks is shipped with
them, so executors need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
