"""chartflow: box-office chart analytics on Apache Spark.

The package turns fetched chart and title pages (or delivered record
batches) into landing tables, moves them through bronze, silver and gold
zones, computes the weekly revenue and rank-movement report, and answers
the serving queries (top-n, headlines, search) as lazy DataFrame
functions.

Layout:

* ``functions``  - Column -> Column expressions (text parsing, labels).
* ``operators``  - DataFrame -> DataFrame operators (cleaning, report,
  serving, extraction, batch decoding, validation).
* ``sources``    - reading and writing zone tables (snapshots, appends,
  keyed inserts, upserts, JDBC landing reads).
* ``plans``      - multi-stage jobs (bronze ingest, landing to gold,
  daily loads, backfills, replays).
* ``streaming``  - Structured Streaming jobs over delivered batches.
* ``jobs``       - one function per named query taking
  ``(spark, data_dir)``; they read the tables stored in ``data_dir``.
"""

__version__ = "0.1.0"
