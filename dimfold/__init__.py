"""dimfold: warehouse modelling and product analytics as Spark DataFrame jobs.

The package is organised by concern:

* ``sources``   - reading raw tables, CSV ingest, table writers and layout tools, constraint checks
* ``functions`` - column expressions (tiers, referrer classes, bitmasks, JSON, strict time parsing)
* ``operators`` - parameterised DataFrame -> DataFrame transforms (dedup, cumulative dimensions,
                  type-2 history, date lists, reduced facts, graph, growth accounting, funnels, ...)
* ``streaming`` - Structured Streaming ingest, event-time windows, sessions and idempotent sinks
* ``plans``     - end-to-end jobs over the raw tables, each returning a DataFrame
"""

__version__ = "0.1.0"
