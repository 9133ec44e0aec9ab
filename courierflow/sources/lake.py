"""Lake zones on any Hadoop-compatible file system (local, HDFS, S3A, ...).

raw zone       Parquet, one row per order record written by an ingest run
cleansed zone  Parquet, one row per order, replaced on every run
curated zone   Parquet partitioned by order_date and city; a run replaces only
               the partitions present in its batch (dynamic partition overwrite)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courierflow.schemas import CURATED_ORDERS_SCHEMA, RAW_ORDERS_SCHEMA

CURATED_PARTITIONS = ["order_date", "city"]


def folder_city(city: Column) -> Column:
    """A city as it names a partition folder.

    An empty text would share the folder of null, so it is written ``~``, and a
    city that begins with ``~`` gets one more.
    """
    return F.when((city == "") | city.startswith("~"), F.concat(F.lit("~"), city)).otherwise(city)


def city_of_folder(value: Column) -> Column:
    """The city that a partition folder stands for."""
    return F.when(value.startswith("~"), F.substring(value, 2, 1 << 30)).otherwise(value)


def read_raw_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw zone with its fixed schema (no inference pass)."""
    return spark.read.schema(RAW_ORDERS_SCHEMA).parquet(path)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw orders delivered as CSV with a header: every column as text, under its name.

    Quotes inside quoted values are doubled, and line breaks may stand there, so a
    file is read by one task.  A field left empty is null, a quoted empty one is an
    empty text.  Files read together need the same header.
    """
    return (spark.read.option("header", True).option("enforceSchema", False).option("multiLine", True)
            .option("lineSep", "\n").option("quote", '"').option("escape", '"')
            # What stands for null must be no possible text, or quoted empty ones would be null as well.
            .option("nullValue", "\0null\0").csv(path))


def write_cleansed(df: DataFrame, path: str) -> None:
    """Replace the cleansed zone."""
    df.write.mode("overwrite").parquet(path)


def write_curated(df: DataFrame, path: str) -> None:
    """Write curated rows, replacing only the (order_date, city) partitions present in ``df``.

    Rows are rebalanced on the partition columns first so each task writes few
    partition folders and files stay large; the hint lets adaptive execution
    split a hot partition over several tasks.
    """
    (df.withColumn("city", folder_city(F.col("city"))).hint("rebalance", *CURATED_PARTITIONS)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*CURATED_PARTITIONS)
       .parquet(path))


def read_curated(spark: SparkSession, path: str, extra: str = "") -> DataFrame:
    """Read the curated zone; order_date and city come back from the folder names.

    Partition values are kept as text (no type inference) so that a city such
    as '007', an empty one or a null city (the default partition) survives exactly.
    ``extra`` declares columns that a job wrote beside the curated ones.
    """
    schema = StructType(CURATED_ORDERS_SCHEMA.fields + (StructType.fromDDL(extra).fields if extra else []))
    df = spark.read.option("basePath", path).schema(schema).parquet(path)
    return df.select(*schema.names).withColumn("city", city_of_folder(F.col("city")))
