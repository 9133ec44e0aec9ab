"""courierflow: food-delivery order analytics on Apache Spark.

The package turns raw delivery orders and order-status events into a curated
Parquet lake, a star schema, marts, dashboards, data-quality reports, stream
assembled completions and a delivery-time model.  Every job is a composition
of DataFrame transformations; I/O stays in ``sources`` and the job entry
points in ``plans`` and ``streaming``.
"""

__version__ = "0.1.0"
