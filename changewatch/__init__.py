"""changewatch: keyed change detection for published documents, on Spark.

A monitor keeps a watchlist of product codes, checks each code's public page,
reads the page's Product Monograph (PM) date, compares it with the last date
recorded in an append-only history log, and reports what changed.  This package
expresses every step as Spark DataFrame operations so that the same logic runs
as one batch cycle, as a replay of many past runs, or as a Structured Streaming
job over a feed of check results or a log of page requests.

Sub-packages:

* ``functions`` -- pure ``Column -> Column`` building blocks (code
  normalisation, URL building, date parsing, page extraction, status rules).
* ``sources``   -- readers and writers: tables, watch workbooks, history log,
  snapshot CSV, page fetching through an injected transport.
* ``operators`` -- ``DataFrame -> DataFrame`` steps: watchlist reduction,
  request resolution, observation reduction, last-known state, reports,
  validation and audits.
* ``plans``     -- complete cycles and backfills composed from the operators,
  plus the named jobs that read a folder of tables.
* ``streaming`` -- the incremental versions over a stream of feed events or
  page requests, with per-code state kept in a checkpoint.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
