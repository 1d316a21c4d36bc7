"""grantscape: research-funding records and their text, processed as Spark DataFrame jobs.

The package turns paged JSON exports of a research-funding API into normalised,
de-duplicated tables (projects, publications, organisations, funds) and annotates
project text with keyphrases and entities.  Every operator is a function from
DataFrame to DataFrame (or Column to Column) built on Spark's own functions, so
Catalyst can prune, push down and plan the work on any cluster size.

Layout:

* ``functions`` -- reusable Column expressions (links, nested records, dates, text).
* ``sources``   -- reading landed tables, raw result pages and the keyed record store.
* ``operators`` -- table operators: latest-by-key, normalisers, text extractors,
  similarity search, taxonomy walks, clustering and classification.
* ``plans``     -- end-to-end jobs, one function per job taking ``(spark, base_dir)``.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

import sys

try:
    # Ship this package's functions to Python workers by value, so vectorised
    # UDFs work on executors where the package is not installed.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
