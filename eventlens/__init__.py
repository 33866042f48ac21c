"""eventlens: event analytics on Spark.

Threshold alerts over trailing windows with rules that change while a job
runs, event-sequence detection, windowed counts and leaderboards, stream
enrichment and timeout joins, trip and geo-grid analytics, and text ingestion
and export, written as DataFrame, Spark SQL and Structured Streaming jobs.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside Spark tasks (pandas UDFs, state functions) are
# shipped with the task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
