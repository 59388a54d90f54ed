"""Ready-made batch jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet table per name (``app_log.parquet``,
``db_feed.parquet``, ``order_info.parquet``, ...). Nothing is collected to
the driver; callers decide whether to show, write or count the result.
"""
