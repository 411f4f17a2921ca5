"""lakecheck: load, validate, reconcile and report on tabular data with Spark.

The package turns raw landing feeds into typed bronze, silver and gold tables,
routes bad rows to a rejection table with a reason, applies incremental batches
and conditional merges, computes star-schema measures under row-level role
filters, reconciles stores against each other and against expected figures,
and analyses scheduler run logs.  Every operator takes and returns Spark
DataFrames, so the work is planned by Catalyst and runs on the cluster.

Layout:

* ``functions``  column expressions: trimming, strict parsing, money rounding.
* ``sources``    reading feeds and tables, versioned table storage.
* ``operators``  general DataFrame operators (routing, checks, merges, ...).
* ``plans``      the retail load-and-check jobs built from the operators.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
