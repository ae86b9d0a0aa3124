"""roadlens: event-stream analytics on Spark.

Plain DataFrame -> DataFrame operators (windows, late data, stream joins,
running aggregates, top-N, sequence patterns, typed ingestion, keyed sinks)
that work on tables and on Structured Streaming, and the road-traffic
monitoring jobs built from them.

Packages:
  sources    table schemas, message ingestion, file/keyed/JDBC sinks
  functions  column expressions (time conversion, exact thresholds, words)
  operators  reusable DataFrame operators
  plans      the jobs: each takes (spark, base_dir) and returns a DataFrame
  streaming  Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions and classes of this package that run in Python workers (Pandas
# operators, stateful processors) travel by value, so executors need only
# pyspark, pandas and pyarrow, not an installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
