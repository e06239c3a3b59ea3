"""Warehouse history loads on Spark.

The package loads dated source extracts into history tables: staging, change
detection, slowly changing dimensions (types 1 and 2), current + history pairs,
surrogate and master keys, fact merges, backdated replay and point-in-time
reads, with data-quality checks that must pass before a result is published.

Layout:

* ``functions`` - column expressions (typing, rounding, row hashes, literals).
* ``sources``   - reading extracts and the load schedule; the warehouse folder
  that versions, publishes and audits every table.
* ``operators`` - DataFrame -> DataFrame building blocks (rewind, classify,
  apply, as-of reads, keys, checks, fact merge, hierarchy).
* ``plans``     - the load jobs and reports, each a function of
  ``(spark, source_dir)`` returning a DataFrame.
* ``streaming`` - the same loads driven by Structured Streaming micro-batches.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
