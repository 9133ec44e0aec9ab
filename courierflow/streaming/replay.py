"""Replays of the archived order-status topic through the streaming jobs.

The archive is landed in broker order and read in micro-batches of bounded size.
A replay ends when all is read; its offsets and the state of open orders stay in
the checkpoint, from where a stopped one goes on.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courierflow.session import job_dir, ship_package, table_path
from courierflow.sources.landing import land_in_broker_order
from courierflow.sources.topic import read_topic_archive
from courierflow.streaming import assembly
from courierflow.streaming.jobs import (
    bounded_run, read_hourly_rollup, read_lake_completions, read_topic_stream, run_until_read,
    start_assembly, start_hourly_rollup, start_monitor, start_update_log,
)

#: Records in a micro-batch of a replay.  Each writes anew the state of all groups that it touches, so few large ones are cheaper.
BATCH_RECORDS = 4_000_000
#: Files of a micro-batch: one task decodes a file, so that there are several.
BATCH_FILES = 24


def _stop_part_way(query: StreamingQuery) -> None:
    """Stop a query once it has finished a micro-batch, whatever it is doing then."""
    while query.isActive and query.lastProgress is None:
        time.sleep(0.05)
    query.stop()
    if query.exception():
        raise query.exception()


def replay_topic(spark: SparkSession, topic_path: str, root: str, slices: int | None = None,
                 stop_part_way: bool = False, idle_restarts: int = 0, rollup: bool = False) -> dict[str, str]:
    """Stream a whole topic archive into a lake and return the lake's, monitor's and rollup's paths.

    There are three ``slices`` at least, so that orders span micro-batches.  No open
    order expires.  ``stop_part_way`` stops the job after its first micro-batch and
    starts it again; ``idle_restarts`` does so without new records at the end.
    """
    ship_package(spark)
    topic = read_topic_archive(spark, topic_path)
    paths = {name: f"{root}/{name}" for name in ("landing", "lake", "monitor", "rollup", "checkpoints")}
    slices = slices or max(3, -(-topic.count() // BATCH_RECORDS))
    land_in_broker_order(topic, paths["landing"], slices * BATCH_FILES)

    def start() -> StreamingQuery:
        records = read_topic_stream(spark, "files", paths["landing"], max_files_per_trigger=BATCH_FILES)
        return start_assembly(assembly.assembly_updates(records, timeout=None), paths["lake"], paths["checkpoints"],
                              available_now=True)

    with bounded_run(spark):
        if stop_part_way:
            _stop_part_way(start())
        for _ in range(1 + idle_restarts):
            run_until_read([start()])
        watching = [start_monitor(spark, paths["lake"], paths["checkpoints"], "parquet", paths["monitor"], available_now=True)]
        if rollup:
            watching.append(start_hourly_rollup(spark, paths["lake"], paths["rollup"], paths["checkpoints"],
                                                available_now=True))
        run_until_read(watching)
    return paths


def stream_order_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders in the lake after streaming the whole topic, with a monitor."""
    paths = replay_topic(spark, table_path(data_dir, "order_events"), job_dir(spark, "stream"))
    return read_lake_completions(spark, paths["lake"])


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake content after stopping part-way, restarting from the checkpoint, and one idle restart."""
    paths = replay_topic(spark, table_path(data_dir, "order_events"), job_dir(spark, "stream-restart"),
                         stop_part_way=True, idle_restarts=1)
    return read_lake_completions(spark, paths["lake"])


def completed_orders_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly completions per city, rolled up by a stream over the lake's completions."""
    paths = replay_topic(spark, table_path(data_dir, "order_events"), job_dir(spark, "stream-rollup"), rollup=True)
    return read_hourly_rollup(spark, paths["rollup"])


def orphan_timeout_eviction(spark: SparkSession, data_dir: str, timeout: str = "3 seconds",
                            pause_s: float = 5.0) -> DataFrame:
    """Orders evicted as idle when the topic arrives in two halves with a pause past the timeout.

    With the idle timeout shortened, every order still open after the first
    half and not touched by the second is evicted without a completion.
    """
    ship_package(spark)
    root = job_dir(spark, "stream-evict")
    topic = read_topic_archive(spark, table_path(data_dir, "order_events"))
    first, last = topic.agg(F.min("broker_time"), F.max("broker_time")).first()
    late = F.col("broker_time") >= F.lit(first + (last - first) / 2 if first else None)
    with bounded_run(spark):
        for half, wait in ((topic.where(~late), 0.0), (topic.where(late), pause_s)):
            time.sleep(wait)
            land_in_broker_order(half, f"{root}/landing")
            updates = assembly.assembly_updates(read_topic_stream(spark, "files", f"{root}/landing"), timeout)
            run_until_read([start_update_log(updates, f"{root}/updates", f"{root}/checkpoints", available_now=True)])
    return assembly.evictions(spark.read.schema(updates.schema).parquet(f"{root}/updates"))
