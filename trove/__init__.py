"""trove: labelled-text and vector classification workloads as Spark DataFrame jobs.

Subpackages:

* ``functions``  column expressions (text normalisation, hashing, IEEE arithmetic)
* ``sources``    readers and writers for the raw corpus formats
* ``operators``  DataFrame-to-DataFrame building blocks (features, models, metrics, matrices)
* ``plans``      end-to-end jobs that read named tables from a folder and return a DataFrame
* ``streaming``  Structured Streaming ingestion jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

# Functions of this package used inside Python UDFs are shipped by value, so
# executors need no installed copy of the package.
from pyspark import cloudpickle as _cloudpickle
import sys as _sys

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
