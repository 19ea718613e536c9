"""Spark jobs that build search-relevance evaluation datasets.

The library turns a raw search-request log into traffic-weighted samples of
search terms, replays or fetches search results for them and samples a few
results per search for people to rate.  It also derives positive and negative
judgments from the ranks editors give to image statements in a knowledge
graph, and loads the datasets into CSV, Parquet or a SQL table.

Every function is a plain DataFrame transformation; the caller owns the
SparkSession.  Modules:

* ``functions``  column expressions (text normalization, hashing, JSON tests)
* ``operators``  DataFrame -> DataFrame steps
* ``sources``    readers and writers for the tables and sinks
* ``plans``      the end-to-end pipelines built from the operators
* ``streaming``  Structured Streaming versions of the log jobs
* ``jobs``       ready-to-run jobs over a folder of Parquet tables
"""

__version__ = "0.1.0"
