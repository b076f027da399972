"""eventmart: a customer and order event warehouse built on PySpark.

The package turns a nested log of customer and order events into a Parquet
warehouse (a flat raw zone, a customer dimension, two factless facts and order
and cancellation summaries) and builds an email-campaign report beside it.

Layout:

* ``functions``  column expressions (event-time parsing, calendar ages, keys)
* ``sources``    readers and writers: tables, JSON lines, guarded sinks
* ``operators``  DataFrame-to-DataFrame transformations
* ``plans``      multi-step jobs that write tables (refresh, batches, merges)
* ``streaming``  Structured Streaming versions of the landing jobs
* ``jobs``       one function per published result, taking (spark, source_dir)
"""

__version__ = "0.1.0"
