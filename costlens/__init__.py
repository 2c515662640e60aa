"""costlens: cloud billing and commitment analytics on Apache Spark.

The package turns a billing line-item table, an account list and saved
cost-analytics API responses into coverage, utilization, inventory and
purchase-recommendation tables.  Every function maps DataFrames to
DataFrames; nothing is collected to the Spark driver.

Sub-packages:

* ``sources``   - explicit-schema readers for billing lines, the account
                  list and the saved JSON responses.
* ``functions`` - Column-level helpers (rounding, percentages, ISO time
                  parsing, eligibility predicates).
* ``operators`` - DataFrame operators: current-delivery view, coverage,
                  reserved-instance metrics, commitments, utilization,
                  recommendations and data-quality checks.
* ``plans``     - report tables, the full report build and billing ingest.
* ``streaming`` - Structured Streaming maintenance of the billing table and
                  of daily aggregates.
* ``jobs``      - ready-to-run jobs that take ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
