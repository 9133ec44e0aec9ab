"""The order-status topic: a Kafka topic live, or its broker-record archive as Parquet.

Both give the columns topic_partition, msg_offset, broker_time, msg_key and
payload, so every operator works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.schemas import TOPIC_SCHEMA


def read_topic_archive(spark: SparkSession, path: str) -> DataFrame:
    """Broker records archived as Parquet."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def from_kafka(df: DataFrame) -> DataFrame:
    """Kafka source rows (batch or stream) in the archive layout."""
    return df.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
                     F.col("timestamp").alias("broker_time"), F.col("key").cast("string").alias("msg_key"),
                     F.col("value").alias("payload"))


def read_topic_kafka(spark: SparkSession, bootstrap: str, topic: str = "order-events",
                     starting_offsets: str = "earliest") -> DataFrame:
    """Batch read of a Kafka topic (needs the Kafka connector on the classpath)."""
    raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return from_kafka(raw)


def publish_events(events: DataFrame, sink: str, path_or_servers: str, topic: str = "order-events",
                   checkpoint: str | None = None) -> None:
    """Publish (order_id, payload) rows keyed by order_id.

    ``sink="kafka"`` writes to a broker; ``sink="json"`` writes key/value
    records as JSON lines to a folder, replacing it (for offline replays).
    """
    records = events.select(F.col("order_id").alias("key"), F.col("payload").alias("value"))
    if sink == "kafka":
        (records.write.format("kafka").option("kafka.bootstrap.servers", path_or_servers)
         .option("topic", topic).save())
    elif sink == "json":
        records.write.mode("overwrite").json(path_or_servers)
    else:
        raise ValueError(f"unknown sink {sink!r}")
