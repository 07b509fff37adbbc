"""Building blocks for preparing text corpora that language models are trained on.

Every operator takes and returns Spark DataFrames; ``jobs`` applies each of
them to the tables of a data folder.  Code that runs in Python workers is
shipped by value, so executors need only PySpark and the packages it uses.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
