"""tillscope: daily store sales analytics on Spark.

The package turns the chain's raw till reports, store master extract and CSV
uploads into a clean store-day table, joins it to store attributes (the
*panel*), and answers the exploratory questions asked of it: grouped summaries,
monthly roll-ups, recent averages, kernel densities, a before/after study of
competitor openings, data-quality checks and missing-value fills.

Every operator is a ``DataFrame -> DataFrame`` function built from native Spark
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans partial aggregation before each shuffle.

Layout:

* ``sources``    - readers with declared schemas, CSV upload parsing
* ``functions``  - column expressions (rounding, percent change, labels)
* ``operators``  - reusable transformations (latest-per-key, summaries,
  selection, event study, density, data quality, partitioned merge)
* ``plans``      - the named analyses, each a function of (spark, data_dir)
* ``streaming``  - Structured Streaming jobs that keep tables current
"""

__version__ = "0.1.0"
