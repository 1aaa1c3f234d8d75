"""pitchside: football feed analytics as Spark DataFrame jobs.

Landed feed responses are parsed into typed log tables; batch plans compute
live alerts and their settlement, team form and frequency models, in-match
sequences and per-poll team statistics; Structured Streaming jobs keep the
logs, live state and outboxes current.

Layout:
    sources    - reading tables, landed JSON and CSV; sinks for logs and snapshots
    functions  - column expressions (price shares, outcome flags, text, buckets)
    operators  - reusable DataFrame -> DataFrame building blocks
    plans      - the analyses, each a function of input DataFrames
    streaming  - Structured Streaming jobs built from the same operators
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (pandas UDFs and
# stateful stream functions) are shipped by value, so executors need no
# installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
