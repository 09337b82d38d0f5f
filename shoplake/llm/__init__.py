"""Jobs that prepare text for training language models: counting, cleaning, mixing and packing.

Every operator takes DataFrames and names of columns, reads whole texts, and keeps rows whose
text is NULL (treated as an empty text) unless its docstring says otherwise.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
