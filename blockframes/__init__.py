"""blockframes: batch analytics over raw block-chain archives on Apache Spark.

The package decodes framed block records into header, transaction, input and
output tables, values every input by the output it spends, packs per-block
value vectors, recomputes Merkle roots, rebalances archives and publishes
per-block objects while skipping unchanged ones, plus reports built on these.

Functions that run in Python on executors (the body decoder, the object
writer, streaming state functions) are pickled by value, so executors need
only PySpark, pyarrow and pandas, not this package.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(sys.modules[__name__])
