"""Streaming job entry points: order assembly into the lake, monitor sink, hourly rollup.

Sources: a Kafka topic (``source="kafka"``) or a landing folder of archived
broker records (Parquet files in the topic layout) read as a file stream.
Sinks: the lake (native Parquet file sink, exactly-once through its
checkpoint and metadata log, partitioned by order_date and city) and a
monitor (console, untruncated, by default).  The monitor and the rollup read what
the lake has committed, so orders are assembled once, whatever watches them.  Each
query has its own checkpoint folder; offsets and state survive a stop and restart.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from courierflow.operators.assembly import COMPLETION_TYPE
from courierflow.schemas import TOPIC_SCHEMA
from courierflow.session import ship_package
from courierflow.sources.lake import city_of_folder, folder_city
from courierflow.sources.topic import from_kafka
from courierflow.streaming import assembly

LAKE_PARTITIONS = ["order_date", "city"]
FOLDER_FILES = 4
#: How long an order may stay idle while a backlog is read.
BACKLOG_TIMEOUT = "2 days"


def read_topic_stream(spark: SparkSession, source: str, location: str, starting_offsets: str = "earliest",
                      topic: str = "order-events", max_files_per_trigger: int | None = None) -> DataFrame:
    """The order-status topic as a streaming DataFrame in the archive layout."""
    if source == "kafka":
        raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", location)
               .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
        return from_kafka(raw)
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def _start(writer: DataStreamWriter, available_now: bool, processing_time: str | None = None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_assembly(updates: DataFrame, lake_path: str, checkpoint_dir: str, available_now: bool = False,
                   processing_time: str | None = None) -> StreamingQuery:
    """Append the completed orders among assembly updates to the lake.

    A micro-batch adds at most ``FOLDER_FILES`` files to a partition of the lake, however many tasks assemble orders.
    """
    done = assembly.completions(updates).withColumn("city", folder_city(F.col("city")))
    done = done.repartition(*LAKE_PARTITIONS, F.pmod(F.xxhash64("order_id"), F.lit(FOLDER_FILES)))
    writer = (done.writeStream.format("parquet").option("path", lake_path)
              .option("checkpointLocation", f"{checkpoint_dir}/lake")
              .partitionBy(*LAKE_PARTITIONS).outputMode("append"))
    return _start(writer, available_now, processing_time)


def start_monitor(spark: SparkSession, lake_path: str, checkpoint_dir: str, sink: str = "console",
                  path: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Show every completed order once it is in the lake; ``sink`` is console, or parquet with a ``path``."""
    writer = (stream_lake_completions(spark, lake_path).writeStream.format(sink).outputMode("append")
              .option("checkpointLocation", f"{checkpoint_dir}/monitor"))
    if sink == "console":
        writer = writer.option("truncate", False)
    if path:
        writer = writer.option("path", path)
    return _start(writer, available_now)


def start_update_log(updates: DataFrame, log_path: str, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Append all assembly updates to a Parquet log, expired orders included, to audit the idle timeout."""
    writer = (updates.writeStream.format("parquet").option("path", log_path)
              .option("checkpointLocation", f"{checkpoint_dir}/updates").outputMode("append"))
    return _start(writer, available_now)


def run_order_assembly(spark: SparkSession, source: str, location: str, lake_path: str, checkpoint_dir: str,
                       starting_offsets: str = "latest", topic: str = "order-events",
                       timeout: str = assembly.DEFAULT_TIMEOUT, monitor: str | None = "console",
                       monitor_path: str | None = None) -> None:
    """The live job: assemble orders from the topic into the lake, with a monitor, until stopped or failed.

    ``starting_offsets`` counts for the first start only; later ones go on from the
    checkpoint.  What has piled up by then is read first, with a longer idle timeout,
    so that no order expires because the job is behind.
    """
    ship_package(spark)

    def start(idle: str, available_now: bool) -> StreamingQuery:
        records = read_topic_stream(spark, source, location, starting_offsets, topic,
                                    max_files_per_trigger=1 if source == "files" else None)
        return start_assembly(assembly.assembly_updates(records, idle), lake_path, checkpoint_dir, available_now)

    run_until_read([start(BACKLOG_TIMEOUT, True)])
    start(timeout, False)
    if monitor:
        start_monitor(spark, lake_path, checkpoint_dir, monitor, monitor_path)
    spark.streams.awaitAnyTermination()


@contextmanager
def bounded_run(spark: SparkSession):
    """For runs that stop when the available input is read: skip no-data micro-batches.

    Idle-state expiry needs those batches in a continuous run, so the setting
    is restored afterwards.
    """
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    old = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, old)


def run_until_read(queries: list) -> None:
    """Wait until availableNow queries have read all there is; raise if one fails."""
    for q in queries:
        q.awaitTermination()


def read_lake_completions(spark: SparkSession, lake_path: str) -> DataFrame:
    """Completed orders in the lake sink (through its metadata log, so each exactly once)."""
    return with_exact_city(spark.read.schema(completion_schema(spark)).parquet(lake_path))


def stream_lake_completions(spark: SparkSession, lake_path: str) -> DataFrame:
    """The lake's completed orders as a stream: each batch that assembly commits, once."""
    return with_exact_city(spark.readStream.schema(completion_schema(spark)).parquet(lake_path))


def completion_schema(spark: SparkSession) -> StructType:
    """Columns of the completions lake, as assembly writes them."""
    updates = spark.createDataFrame([], StructType([
        StructField("kind", StringType()), StructField("order_id", StringType()),
        StructField("completion_no", IntegerType()), *COMPLETION_TYPE]))
    return assembly.completions(updates).schema


def with_exact_city(lake_rows: DataFrame) -> DataFrame:
    return lake_rows.withColumn("city", city_of_folder(F.col("city")))


# ---------------------------------------------------------------- hourly rollup

def hourly_rollup(completed: DataFrame) -> DataFrame:
    """Completions per (UTC hour of delivery, city): count, late count, mean delivery time.

    No watermark: a completion arriving late still updates its hour.  State is
    one row per (hour, city) seen.
    """
    hour_start = F.timestamp_seconds(F.floor(F.unix_seconds("time_delivered") / 3600) * 3600)
    return (completed.groupBy(hour_start.alias("window_start"), "city")
            .agg(F.count(F.lit(1)).alias("completed_orders"),
                 F.count_if(F.col("is_late")).alias("late_orders"),
                 F.avg("delivery_time_min").alias("avg_delivery_time_min")))


def start_hourly_rollup(spark: SparkSession, lake_path: str, rollup_path: str, checkpoint_dir: str,
                        available_now: bool = False) -> StreamingQuery:
    """Stream the lake's completions into an hourly rollup table, updated batch by batch.

    Each micro-batch's updated rows are written under ``batch_id=<n>`` (an
    overwrite per batch id, so a retried batch is idempotent); the current
    rollup is the latest row per key, see :func:`read_hourly_rollup`.
    """
    rollup = hourly_rollup(stream_lake_completions(spark, lake_path))

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{rollup_path}/batch_id={batch_id}")

    writer = (rollup.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", f"{checkpoint_dir}/rollup"))
    return _start(writer, available_now)


def read_hourly_rollup(spark: SparkSession, rollup_path: str) -> DataFrame:
    """Latest value of every (window_start, city) row of the rollup table."""
    df = spark.read.parquet(rollup_path)
    latest = F.max_by(F.struct("completed_orders", "late_orders", "avg_delivery_time_min"), "batch_id")
    return (df.groupBy("window_start", "city").agg(latest.alias("r"))
            .select("window_start", "city", F.col("r.completed_orders").cast("bigint").alias("completed_orders"),
                    F.col("r.late_orders").cast("bigint").alias("late_orders"), "r.avg_delivery_time_min"))
