"""carepulse: hospital quality, readmission and spending analytics on Apache Spark.

The package turns raw public hospital-quality extracts into cleaned tables, a
hospital master table and a state summary, answers the analytical questions a
quality dashboard needs, and checks its own outputs with declarative
data-quality rules.

Layout:

* ``functions``  Column -> Column helpers (id padding, numeric parsing, lookups,
  rounding, flags, labels).
* ``operators``  generic DataFrame -> DataFrame operators (dedup, rollups,
  distributed tiles, quality checks).
* ``sources``    dataset registry, scans and sinks (CSV, JSON pages, Parquet),
  landing with an audit trail, the JSON quality report.
* ``plans``      the hospital pipeline, the analytical queries and the jobs
  that run them over a folder of tables.
* ``streaming``  Structured Streaming versions of the landing and upsert jobs.
"""

__version__ = "0.1.0"
