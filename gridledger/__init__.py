"""gridledger: incremental analytics over paginated JSON feeds on Spark.

The first dataset is daily net electricity generation by balancing area
(respondent), energy source (fuel) and time zone.  Pages of the feed land as
JSON files in a stage; each file is loaded once into a raw table, raw rows are
flattened and typed into an append-only fact table, and monthly totals are
rebuilt from the facts.  Around that pipeline sit audits of the stage and the
fetch log, data-quality reports and time-series analytics over the facts.

Everything is expressed with the DataFrame / SQL / Structured Streaming APIs so
that Catalyst plans the work; Python runs inside tasks only where the built-in
functions cannot express a step (splitting concatenated JSON documents, the
feed's HTTP client).
"""

__all__ = ["schemas", "session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside tasks (Arrow UDFs, mapInPandas
# and data source code) travel with the task by value, so executors need no
# installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
