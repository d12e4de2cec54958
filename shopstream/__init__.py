"""Real-time e-commerce analytics on Spark.

The package turns raw app logs, collector requests and a database change feed
into daily-active-device tables, dashboard reports, order records and a
searchable sale detail. Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark's own expressions, so the same code serves batch
backfills and Structured Streaming micro-batches.

Layout:

* ``functions``  -- column expressions (JSON typing, form decoding, time, text).
* ``sources``    -- readers for the landed tables and streams, with fixed schemas.
* ``sinks``      -- idempotent table writers (DAU table, archive, topics).
* ``operators``  -- the data work: parsing, deduplication, reports, CDC, sales.
* ``plans``      -- runnable jobs: read tables, apply operators, return a result.
* ``streaming``  -- Structured Streaming jobs built on the same operators.
"""

__version__ = "0.1.0"
