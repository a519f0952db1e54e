"""tillroll: retail order analytics on Spark.

Plain functions from DataFrames to DataFrames that ingest, profile, clean,
validate and analyse retail order data (an online shop feed, a constrained
store database, a flat sales file and a scraped clothing catalogue).

Subpackages:

* ``functions``  - column expressions (money, dates, text) built from Spark built-ins.
* ``sources``    - table readers, CSV/Parquet scans and sinks, the shared work folder.
* ``operators``  - reusable DataFrame operators: de-duplication, profiling, imputing,
                   distributed global ordering, rule checks.
* ``plans``      - the business queries, grouped by data set.
* ``streaming``  - Structured Streaming jobs (incremental loads and live aggregates).
"""

__version__ = "0.1.0"
