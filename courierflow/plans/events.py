"""Jobs over the order-status topic archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courierflow.operators import assembly, events, recovery
from courierflow.plans.lake import curated_orders
from courierflow.session import job_dir, table_path
from courierflow.sources.topic import publish_events, read_topic_archive


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_archive(spark, table_path(data_dir, "order_events"))


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broker record decoded into typed columns."""
    return events.decode_events(topic(spark, data_dir))


def event_format_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records failing the message format, with the reason."""
    return events.format_errors(topic(spark, data_dir))


def event_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long records take to reach the broker, per topic partition and status."""
    return events.lag_profile(topic(spark, data_dir))


def order_status_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status sequence audit per order."""
    return events.status_sequences(topic(spark, data_dir)).drop("first_arrival")


def event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row audit of the whole topic, read from the earliest offset."""
    return events.event_audit(topic(spark, data_dir))


def order_assembly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders folded from the whole topic."""
    return assembly.assemble_from_topic(topic(spark, data_dir))


def recover_orders(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Add orders that complete only with repaired records to the zone at ``path``, beside the stream's lake.

    The stream keeps a log of its own files, so these orders have a folder to
    themselves.  Orders already there are not added again.
    """
    found = recovery.recovered_orders(records)
    spark.createDataFrame([], found.schema).write.mode("append").parquet(path)
    stored = spark.read.schema(found.schema).parquet(path).select("order_id")
    found.join(stored, "order_id", "left_anti").write.mode("append").parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def stalled_order_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders that assembly misses because of a misspelled status or a missing order id."""
    return recover_orders(spark, topic(spark, data_dir), f"{job_dir(spark, 'recovered')}/orders")


def open_orders_at_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders still open after the whole topic is folded."""
    return assembly.open_orders(events.decode_events(topic(spark, data_dir)))


def stream_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic-assembled orders vs the batch lake on distance, durations and late flag."""
    return assembly.reconcile_with_lake(order_assembly_backfill(spark, data_dir), curated_orders(spark, data_dir))


def event_replay_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four JSON status events per curated order, published keyed by order id; returns the rows that were published."""
    folder = job_dir(spark, "replay")  # names the checkpoint folder too
    replay = events.replay_events(curated_orders(spark, data_dir)).checkpoint()
    publish_events(replay, "json", f"{folder}/order-events")
    return replay
