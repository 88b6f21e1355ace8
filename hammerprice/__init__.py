"""Sold-listing price histories on Spark.

The package turns stored auction listings into per-product, per-condition price
histories in US dollars: it cleans scraped text, converts yen with gap-filled daily
rates, tags titles from a regex dictionary, identifies products with include and
exclude rules, filters outliers against a monthly baseline and computes exact
rolling medians.  Pages fetched from the auction site and rate site are extracted
into listings and quotes, and the discovery, ingest and refresh jobs keep the
stored tables current in batch or as streams.

Subpackages:

* ``functions``  Column -> Column helpers (text folding, amounts, times, money).
* ``operators``  DataFrame -> DataFrame steps, one per unit of work.
* ``sources``    readers and writers for tables, seed CSVs and JSON feeds.
* ``plans``      composed jobs: the price history, discovery, ingest, refresh.
* ``streaming``  Structured Streaming versions of ingest, dedup and refresh.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs on executors (pandas UDFs, grouped and mapped pandas
# functions) is shipped by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
