"""martpulse: an e-commerce real-time warehouse on Spark DataFrames.

The package turns an online shop's raw inputs -- app logs posted by phones,
the database change feed, and copies of the shop database -- into daily
active-device tables, current dimension tables, enriched orders, a wide
order-line table whose payments are split over the lines to the cent, and
the revenue and activity reports a dashboard reads.

Layout:

* ``functions`` -- column expressions (JSON fields, UTC date parts, money in cents, tokens).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks for batch and streaming use.
* ``sources``   -- reading tables and streams, and the idempotent sinks the jobs write to.
* ``plans``     -- ready-made batch jobs: ``(spark, data_dir) -> DataFrame``.
* ``streaming`` -- Structured Streaming jobs with checkpoints and exactly-once outputs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
