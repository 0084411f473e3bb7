"""lakeforge: data-lake jobs on Spark.

Star-schema sales reporting, word counts over text, comparing two journal
lists, versioned tables, loading SQL tables and paged APIs into Parquet with
audits, file manifests, and event-time aggregation of sale-event streams.
Every operator is a function from DataFrames to a DataFrame built on the
public DataFrame, SQL and Structured Streaming APIs.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers (sketch folding, file listing and
# hashing, the REST data source) are shipped with each task by value, so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
