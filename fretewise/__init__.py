"""fretewise: delivery-performance analytics on Spark.

The package cleans and reconciles an order-management (sales) feed with a
carrier-tracking feed, publishes an audited star schema with gap-free
surrogate keys, computes lead-time, SLA, freight-cost and warehouse-queue
indicators, and trains a random forest that flags orders likely to arrive
late.  Every step is a DataFrame transformation, so it scales with the
cluster rather than with one machine.

Layout:

* ``functions``  column expressions (date parsing, lead time, labels, ...)
* ``sources``    declared-schema readers for the feeds, CSV and JSON sinks
* ``operators``  reusable DataFrame operators (dedup, keys, joins, faults)
* ``plans``      the jobs: ETL, reports, data-quality checks, incremental load
* ``ml``         the late-delivery model and its evaluation
* ``streaming``  Structured Streaming jobs over the tracking feed
"""

__version__ = "0.1.0"
