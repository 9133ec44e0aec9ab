"""Job entry points.  Each takes a SparkSession plus input/output locations.

Functions named for a report take ``(spark, data_dir)``: ``data_dir`` holds the
Parquet tables ``raw_orders``, ``delivery_feed`` and ``order_events``; jobs that
write put their output under the session's shared checkpoint folder.
"""
