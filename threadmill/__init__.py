"""Spark jobs for large dumps of threaded forum discussions.

- ``functions``: column expressions.
- ``operators``: DataFrame transformations.
- ``sources``: readers and writers for dumps, tables, archives and models.
- ``jobs``: end-to-end batch jobs that read input paths and write results.
- ``streaming``: Structured Streaming jobs that update the same results incrementally.
- ``plans``: named queries over a directory of forum tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
