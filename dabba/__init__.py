"""dabba: food-delivery order analytics on Apache Spark.

The package turns raw order batches from an app feed into a keyed, date-partitioned order
table and reports on it. Every step is a DataFrame-to-DataFrame function so Catalyst can plan
the whole chain; only the jobs in ``dabba.plans`` and ``dabba.streaming`` write to storage.

Layout:

* ``dabba.schema``      column lists, declared schemas and the rule constants
* ``dabba.functions``   Column helpers (text, privacy, time, money, price bands)
* ``dabba.sources``     readers for the feed, headers, order table and load log; CSV batches
* ``dabba.operators``   validation, cleaning, enrichment, profiling and estimates
* ``dabba.plans``       batch jobs: ingest, transform, load, merge, reports, layout
* ``dabba.streaming``   Structured Streaming versions of ingest, dedup and monitoring
* ``dabba.jobs``        one callable per job taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
