"""The order fact with all its versions, loaded run by run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courierflow.operators import history
from courierflow.plans.lake import raw_orders, records_by_run
from courierflow.session import filtered_joins, job_dir

HISTORY_SCHEMA = ("order_id string, valid_from date, restaurant_id string, driver_id string, city string, order_date date, "
                  "hour int, distance_km double, prep_time_min double, delivery_time_min double, order_amount double, is_late boolean")


def create_history(spark: SparkSession, path: str) -> None:
    """An empty history in a new folder."""
    spark.createDataFrame([], HISTORY_SCHEMA).write.parquet(path)


def append_run(spark: SparkSession, records: DataFrame, path: str, run: date) -> None:
    """Add the versions that one ingest run starts; which ones they end follows from that.

    A run that is repeated, also after it failed half-way, adds only what is missing.
    """
    stored = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    with filtered_joins(spark):
        history.new_versions(stored, records, run).write.mode("append").parquet(path)


def fact_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every ingest run into a fresh history; each version of each order with the runs that began and ended it."""
    path = job_dir(spark, "fact-history")
    create_history(spark, path)
    for run, records in records_by_run(raw_orders(spark, data_dir)):
        append_run(spark, records, path, run)
    return history.with_end(spark.read.schema(HISTORY_SCHEMA).parquet(path))
