"""Partner feed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courierflow.operators.feed import cast_failures, conform_feed
from courierflow.session import job_dir, table_path
from courierflow.sources.feed import read_feed_csv, write_conformed


def ingest_feed(spark: SparkSession, feed: DataFrame, out_path: str) -> DataFrame:
    """Conform a feed (checked before any output is written) and write it, replacing the last one."""
    conformed = conform_feed(feed)
    write_conformed(conformed, out_path)
    return spark.read.parquet(out_path)


def ingest_feed_csv(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """The ingest job for a CSV drop."""
    return ingest_feed(spark, read_feed_csv(spark, csv_path), out_path)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the partner feed table into a fresh output folder and return what was written."""
    feed = spark.read.parquet(table_path(data_dir, "delivery_feed"))
    return ingest_feed(spark, feed, f"{job_dir(spark, 'feed')}/conformed")


def feed_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unreadable values per numeric column of the partner feed."""
    return cast_failures(spark.read.parquet(table_path(data_dir, "delivery_feed")))
