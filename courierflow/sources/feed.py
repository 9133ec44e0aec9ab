"""Partner CSV drops: read every field as text and write the conformed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, every field as text (typing happens in conform_feed)."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def write_conformed(df: DataFrame, path: str) -> None:
    """Replace the conformed feed output."""
    df.write.mode("overwrite").parquet(path)
