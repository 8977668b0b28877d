"""tidewater: Spark jobs that turn raw shop and catalog feeds into audited analytical tables.

The package is a set of plain ``DataFrame -> DataFrame`` functions:

* ``sources``   - declared schemas, Parquet/CSV readers and writers, the raw zone, REST listing/fetch.
* ``functions`` - Column expressions: ISO-8601 parsing, trimming, category tiers, money measures.
* ``operators`` - reusable table operators: keep-first/latest, audits, multiset diffs, integrity checks,
                  skew-safe sessionisation, per-group top-k, upserts.
* ``plans``     - the named jobs (sales study, staging, analytics, catalog load and reports).
* ``streaming`` - Structured Streaming collectors and the streaming sessioniser.
"""

__version__ = "0.1.0"
